"""Numeric column expressions for measurements, questionnaire responses and model outputs."""

from __future__ import annotations

import sys
from functools import cache
from math import isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Spark would otherwise sort it above every number and propagate it through sums."""
    return F.when(~F.isnan(value), value)


@cache
def decimal_digits() -> str:
    """Return all Unicode decimal digits. Each script's digits are contiguous and ordered from 0 to 9."""
    return "".join(filter(str.isdecimal, map(chr, range(sys.maxunicode + 1))))


def leading_digit(text: Column) -> Column:
    """Return the value of the first character if it is a decimal digit in any script, otherwise null."""
    first_char = F.nullif(F.substring(text, 1, 1), F.lit(""))
    return (
        F.nullif(F.position(first_char, F.lit(decimal_digits())), F.lit(0)) - 1
    ) % 10


def round_to_multiple(value: Column, step: int) -> Column:
    """Round to the nearest multiple of ``step``, using half-even rounding for ties."""
    return (F.rint(value / step) * step).try_cast("long")


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability. Extreme values saturate to exactly 0 or 1."""
    return 1 / (1 + F.exp(-log_odds))


def logit_margin(negative_logit: Column, positive_logit: Column) -> Column:
    """Return the log odds of the positive class for a binary classifier."""
    return positive_logit.cast("double") - negative_logit.cast("double")


def softmax_probability(negative_logit: Column, positive_logit: Column) -> Column:
    """Return the positive class probability, computed from the margin to avoid overflow on large logits."""
    return sigmoid(logit_margin(negative_logit, positive_logit))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the per-row log loss (natural log). It stays finite even when the probability rounds to 0 or 1."""
    wrong_class_logit = F.when(label == 1, -log_odds).otherwise(log_odds)
    return F.greatest(wrong_class_logit, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(wrong_class_logit))
    )


def seeded_hash(seed: int | Column, *keys: str) -> Column:
    """Return a seeded 64-bit hash of the keys that is deterministic across runs, retries and partitionings."""
    return F.xxhash64(F.lit(seed), *keys)


def keyed_permutation(
    position: Column, size: int, key: Column, rounds: int = 8
) -> Column:
    """Map ``position`` through a pseudo-random permutation of ``range(size)`` determined by ``key``.

    Each round applies a Feistel step to the indices below the largest perfect square not exceeding ``size``, then
    rotates all indices so that the remainder moves into that range. Both steps are bijective, so the permutation never
    has to be materialized or sorted.
    """
    radix = isqrt(size)

    def apply_round(index: Column, round_no: Column) -> Column:
        left = F.call_function("div", index, F.lit(radix))
        right = index % radix
        permuted = (
            right * radix
            + (left + F.pmod(F.xxhash64(key, round_no, right), radix)) % radix
        )
        rotation = F.pmod(F.xxhash64(key, round_no), size)
        return (
            F.when(index < radix * radix, permuted).otherwise(index) + rotation
        ) % size

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(rounds)), position.cast("long"), apply_round
    )
