"""Streaming inference for requested employee-category pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from talentloom.models.runs import RunRegistry
from talentloom.plans.feature_store import (
    get_block_store,
    get_run_blocks,
    join_stored_blocks,
    require_matching_encodings,
)
from talentloom.runtime import (
    ScratchDirectory,
    broadcast_if_small,
    releasing_intermediates,
)
from talentloom.sources.blocks import Block
from talentloom.sources.staff import EMPLOYEE, get_declared_schema
from talentloom.sources.store import TableStore
from talentloom.streaming.tables import (
    FileStreamSource,
    StreamingTable,
    append_batch,
    stored_or_empty,
)


class RequestScorer:
    """Load a stored run once and score pairs from stored feature blocks. ``blocks`` must include the run's blocks."""

    def __init__(self, store: TableStore, run_name: str, blocks: Sequence[Block]):
        self._store = store
        self._run = RunRegistry(store)[run_name]
        self._models, self._blocks = self._run.load(), get_run_blocks(
            self._run.tables, blocks
        )

    def score(self, requests_df: DataFrame) -> DataFrame:
        """Add the run's mean ``prediction``. Fails if a block's encodings have been refitted since training."""
        require_matching_encodings(self._store, self._run.tables, self._blocks)
        employees_df = broadcast_if_small(requests_df.select(EMPLOYEE))
        features_df = join_stored_blocks(
            get_block_store(self._store), requests_df, self._blocks, employees_df
        )
        return self._models.score(features_df, requests_df.columns).drop(
            "fold_predictions"
        )


def score_requests(
    store: TableStore, run_name: str, blocks: Sequence[Block], requests_df: DataFrame
) -> DataFrame:
    """Score a single DataFrame of pairs with a :class:`RequestScorer`."""
    return RequestScorer(store, run_name, blocks).score(requests_df)


def start_scoring_stream(
    store: TableStore, run_name: str, blocks: Sequence[Block], source: FileStreamSource
) -> StreamingTable:
    """Append each incoming request and its score to ``request_scores``, exactly once across restarts.

    The query is stateless. Each micro-batch reads the current feature blocks, and only the buckets for its employees.
    A run's post-prediction step is applied per micro-batch, so any ranking it does is within that batch.
    """
    name = "request_scores"
    schema = get_declared_schema("test_pairs")
    scorer = RequestScorer(store, run_name, blocks)

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        with ScratchDirectory(store.spark) as scratch, releasing_intermediates(
            store.spark
        ):
            append_batch(store, name, scorer.score(scratch.store(batch_df)), batch_id)

    query = source.start(
        source.read(store.spark, schema).writeStream.foreachBatch(score_batch),
        store,
        name,
    )
    return StreamingTable(
        query,
        partial(
            stored_or_empty,
            store,
            name,
            StructType.fromDDL(f"{schema}, prediction double"),
        ),
    )
