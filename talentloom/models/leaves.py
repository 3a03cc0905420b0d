"""Compute boosted tree scores for every alternative value of a single feature, in one pass over the leaves."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel

from talentloom.models.boosting import extract_leaf_log_odds

BIN_DTYPE = np.dtype("<u2")

# Above this average number of leaves per tree, traversing the trees for each value is cheaper.
_MAX_LEAVES_PER_TREE = 128
# Leaf values closer than this within a tree differ only by rounding error, so only the model can reproduce their order.
_MIN_GAP = 1e-9
# Doubles add integers of up to this many bits exactly, so the summation order does not matter.
_EXACT_BITS = 51

_TREE_NODE_PATTERN = re.compile(
    r"^ {4}( *)(?:(If|Else) \(feature (\d+) \S+ (\S+)\)|Predict)", re.MULTILINE
)


def _parse_leaf_conditions(
    model: GBTClassificationModel,
) -> Iterator[list[tuple[int, float, bool]]]:
    """Yield the decision path to each leaf, in order, as (feature index, threshold, is left branch) tuples."""
    path = []
    for indent, branch, index, threshold in _TREE_NODE_PATTERN.findall(
        model.toDebugString
    ):
        path = path[: len(indent)]
        if branch:
            path.append((int(index), float(threshold), branch == "If"))
        else:
            yield path


class SplitInput(NamedTuple):
    """A feature's index (``place``), split ``points``, dependent ``leaves`` and leaf-by-bin match mask (``admits``)."""

    place: int
    points: np.ndarray
    leaves: np.ndarray
    admits: np.ndarray


class LeafIndex(NamedTuple):
    """The log-odds contribution of each leaf (``steps``) and the features that the trees split on (``inputs``).

    Contributions are scaled to integers, so rows that reach the same leaves tie regardless of summation order.
    """

    steps: np.ndarray
    inputs: list[SplitInput]

    @classmethod
    def of(
        cls, model: GBTClassificationModel, split_points: Sequence[Sequence[float]]
    ) -> LeafIndex | None:
        """Build the index from a model and its ``split_points``. Return None if the model should score rows directly."""
        trees = extract_leaf_log_odds(model)
        leaf_values = np.concatenate(trees)
        gaps = np.concatenate([np.diff(np.unique(tree)) for tree in trees])
        too_large = (
            len(leaf_values) > _MAX_LEAVES_PER_TREE * len(trees)
            or max(map(len, split_points)) > np.iinfo(BIN_DTYPE).max
        )
        if too_large or not len(gaps) or gaps.min() < _MIN_GAP:
            return None
        bin_masks = [{} for _ in split_points]
        upper_edges = [np.array([*points, math.inf]) for points in split_points]
        for leaf, conditions in enumerate(_parse_leaf_conditions(model)):
            for index, threshold, is_left in conditions:
                bin_masks[index][leaf] = bin_masks[index].get(leaf, True) & (
                    (upper_edges[index] <= threshold) == is_left
                )
        inputs = [
            SplitInput(
                index,
                np.array(split_points[index]),
                np.array(list(leaf_masks)),
                np.array(list(leaf_masks.values())),
            )
            for index, leaf_masks in enumerate(bin_masks)
            if leaf_masks
        ]
        return cls(
            np.rint(
                np.ldexp(
                    leaf_values, _EXACT_BITS - math.frexp(np.abs(leaf_values).sum())[1]
                )
            ),
            inputs,
        )

    def bins(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index for each row and each of the ``inputs``: the number of split points below the value."""
        return np.stack(
            [
                feature.points.searchsorted(values[:, feature.place])
                for feature in self.inputs
            ],
            axis=1,
        ).astype(BIN_DTYPE)

    def scores_by_bin(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """For each of the ``inputs``, yield every row's scaled log odds with that feature set to each of its bins."""
        mismatches = [
            ~feature.admits[:, row_bins]
            for feature, row_bins in zip(self.inputs, bins.T, strict=True)
        ]
        mismatch_counts = np.zeros((len(self.steps), len(bins)), np.uint8)
        for feature, mismatch in zip(self.inputs, mismatches, strict=True):
            mismatch_counts[feature.leaves] += mismatch
        scores = self.steps @ (mismatch_counts == 0)
        for feature, mismatch, row_bins in zip(
            self.inputs, mismatches, bins.T, strict=True
        ):
            reachable = (mismatch_counts[feature.leaves] == mismatch).astype(float)
            contributions = reachable.T @ (
                feature.admits * self.steps[feature.leaves, None]
            )
            yield contributions + (
                scores - contributions[np.arange(len(bins)), row_bins]
            )[:, None]
