"""Text embeddings, and cosine similarity between a category and the texts in an entity's history.

An *encoder* takes a DataFrame of distinct values in a ``text`` column and adds a ``vector`` column: either a dense
numeric array or a sparse map of the non-zero entries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, MapType

from talentloom.functions.text import distinct_substrings, char_ngrams
from talentloom.functions.vectors import (
    bind_once,
    constant_array,
    cosine_similarity,
    norm,
    value_counts,
)
from talentloom.operators.relational import (
    lookup_join_by_digest,
    cross_join_dimension,
    salted_join,
)
from talentloom.runtime import collect_at_most, map_concurrently, materialize

Encoder = Callable[[DataFrame], DataFrame]

MAX_SHARED_CATEGORIES = 32


def make_static_encoder(token_vectors: DataFrame) -> Encoder:
    """Create an encoder that averages the vectors of the tokens found in a text and adds their count as ``n_tokens``.

    ``token_vectors`` has the columns ``token`` and ``vector``. A token counts once if it occurs as an
    exact substring; a text with no matches gets a zero vector. Texts are split into substrings of each token
    length and joined to ``token_vectors``, so the cost scales with text length rather than vocabulary size.
    """
    width_by_token_length = dict(
        token_vectors.groupBy(F.length("token")).agg(F.max(F.size("vector"))).collect()
    )
    if not width_by_token_length:
        raise ValueError("The encoder has no tokens.")
    width = max(width_by_token_length.values())
    mean_vector = F.expr(
        f"array({', '.join(f'coalesce(avg(double(vector[{j}])), 0D)' for j in range(width))})"
    )
    substrings = F.array_prepend(
        distinct_substrings(F.col("text"), sorted(width_by_token_length)),
        F.lit(None).cast("string"),
    )

    def encode(texts: DataFrame) -> DataFrame:
        # Keep the text only on the null-token sentinel row: repeating it per substring would be quadratic in its length.
        return (
            texts.select("text", F.unhex(F.sha2("text", 256)).alias("digest"))
            .select("*", F.explode(substrings).alias("token"))
            .withColumn("text", F.when(F.col("token").isNull(), F.col("text")))
            .join(token_vectors, "token", "left")
            .filter("text IS NOT NULL OR vector IS NOT NULL")
            .groupBy("digest")
            .agg(
                F.max("text").alias("text"),
                F.count("vector").cast("int").alias("n_tokens"),
                mean_vector.alias("vector"),
            )
            .drop("digest")
        )

    return encode


def subword_encoder(texts: DataFrame) -> DataFrame:
    """Encode texts as sparse counts of character n-grams of length 1 to 3, with no model and no hash collisions."""
    return texts.withColumn("vector", value_counts(char_ngrams(F.col("text"))))


def make_hashed_subword_encoder(width: int = 256) -> Encoder:
    """Create a feature-hashing variant of :func:`subword_encoder` that returns L2-normalized arrays of size ``width``.

    An n-gram's hash determines its index and sign, so collisions cancel out on average and cosine similarities stay
    within about ``1 / sqrt(width)`` of the exact value. A text with no n-grams gets a zero vector.
    """

    def to_signed_vector(counts: Column) -> Column:
        def signed_count(index: Column) -> Column:
            return F.coalesce(counts[index], F.lit(0)) - F.coalesce(
                counts[index + width], F.lit(0)
            )

        return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), signed_count)

    def normalize(vector: Column) -> Column:
        return bind_once(
            F.greatest(norm(vector), F.lit(1.0)),
            lambda l2_norm: F.transform(vector, lambda x: x / l2_norm),
        )

    buckets = F.transform(
        char_ngrams(F.col("text")), lambda ngram: F.pmod(F.hash(ngram), 2 * width)
    )
    return lambda texts: texts.withColumn(
        "vector",
        bind_once(bind_once(value_counts(buckets), to_signed_vector), normalize),
    )


def make_model_encoder(
    load_model: Callable[[], Callable[[np.ndarray], np.ndarray]], batch_size: int = 256
) -> Encoder:
    """Create an encoder from a user-supplied model, such as a sentence transformer.

    ``load_model`` runs once per Python worker. It returns a function that maps an array of texts to a
    matrix with one row per text.
    """
    embed = predict_batch_udf(
        load_model, return_type=ArrayType(DoubleType()), batch_size=batch_size
    )
    return lambda texts: texts.withColumn("vector", embed("text"))


def embed_distinct(df: DataFrame, column: str, encoder: Encoder) -> DataFrame:
    """Encode each distinct non-null value of a column once."""
    return encoder(df.select(F.col(column).alias("text")).dropna().distinct())


def _is_sparse(df: DataFrame, vector_col: str) -> bool:
    return isinstance(df.schema[vector_col].dataType, MapType)


def _embed_with_norm(
    df: DataFrame, column: str, encoder: Encoder, output_col: str
) -> DataFrame:
    embeddings = embed_distinct(df, column, encoder)
    values = (
        F.map_values("vector") if _is_sparse(embeddings, "vector") else F.col("vector")
    )
    return embeddings.select("text", "vector", norm(values)).toDF(
        output_col, f"{output_col}_vector", f"{output_col}_norm"
    )


def _cosine_with_text(
    query_vector: Column, query_norm: Column, is_sparse: bool
) -> Column:
    text_vector = F.col("text_vector")
    if is_sparse:
        # Only keys present in the query contribute to the dot product.
        text_vector = F.transform(
            F.map_keys(query_vector),
            lambda key: F.coalesce(F.col("text_vector")[key], F.lit(0)),
        )
        query_vector = F.map_values(query_vector)
    return cosine_similarity(query_vector, text_vector, query_norm * F.col("text_norm"))


def _with_similarity(df: DataFrame) -> DataFrame:
    cosine = _cosine_with_text(
        F.col("query_vector"), F.col("query_norm"), _is_sparse(df, "query_vector")
    )
    return df.withColumn("similarity", cosine)


def compute_similarity_matrix(
    queries: DataFrame,
    query_col: str,
    texts: DataFrame,
    text_col: str,
    encoder: Encoder,
) -> DataFrame:
    """Compute the cosine ``similarity`` between every distinct ``query_col`` value and every distinct ``text_col`` value."""
    joined_df = cross_join_dimension(
        _embed_with_norm(texts, text_col, encoder, "text"),
        _embed_with_norm(queries, query_col, encoder, "query"),
    )
    return (
        _with_similarity(joined_df)
        .select("query", "text", "similarity")
        .toDF(query_col, text_col, "similarity")
    )


def _similarity_stats_sql(similarity_expr: str) -> str:
    return f"struct(avg({similarity_expr}) AS sim_mean, max({similarity_expr}) AS sim_max, min({similarity_expr}) AS sim_min)"


class AffinityScorer:
    """Scores each (entity, category) pair by the category's similarity to the entity's text histories.

    Categories are encoded once and reused across histories. If there are at most ``max_shared``, they are
    inlined in the query plan as literals: each similarity is computed once per text, and a history is aggregated
    to one row per entity before the join with the pairs. Otherwise, each pair is joined to its entity's history.
    """

    def __init__(
        self,
        pairs: DataFrame,
        entity_col: str,
        category_col: str,
        encoder: Encoder,
        max_shared: int = MAX_SHARED_CATEGORIES,
    ) -> None:
        self._pairs = pairs.select(entity_col, category_col)
        self._entity = entity_col
        self._category = category_col
        self._encoder = encoder
        self._categories = _embed_with_norm(pairs, category_col, encoder, "query")
        self._shared = collect_at_most(self._categories, max_shared)
        if self._shared is None:
            self._categories = materialize(self._categories)

    def _per_entity(self, history: DataFrame) -> DataFrame:
        """Return one row per entity, with a ``summaries`` map from category to similarity statistics."""
        category_array = constant_array(
            [row.asDict() for row in self._shared],
            self._categories.schema.simpleString(),
        )
        is_sparse = _is_sparse(self._categories, "query_vector")
        cosines = F.transform(
            category_array,
            lambda query: _cosine_with_text(
                query.query_vector, query.query_norm, is_sparse
            ),
        )
        scores = materialize(
            _embed_with_norm(history, "text", self._encoder, "text").select(
                "text", cosines.alias("cosines")
            )
        )
        stats = F.array(
            *[
                F.expr(_similarity_stats_sql(f"cosines[{index}]"))
                for index in range(len(self._shared))
            ]
        )
        stats_by_category = F.map_from_arrays(category_array["query"], stats).alias(
            "summaries"
        )
        return (
            lookup_join_by_digest(history, scores, "text", "inner")
            .groupBy(self._entity)
            .agg(stats_by_category)
        )

    def _per_pair(self, history: DataFrame) -> DataFrame:
        """Return one row per pair, with a ``summaries`` map containing only that pair's category."""
        text_embeddings = materialize(
            _embed_with_norm(history, "text", self._encoder, "text")
        )
        categories = self._categories.withColumnRenamed("query", self._category)
        encoded_history = lookup_join_by_digest(
            history, text_embeddings, "text", "inner"
        )
        joined_df = salted_join(encoded_history, self._pairs, self._entity).join(
            categories, self._category
        )
        stats_by_category = F.create_map(
            self._category, F.expr(_similarity_stats_sql("similarity"))
        ).alias("summaries")
        return (
            _with_similarity(joined_df)
            .groupBy(self._entity, self._category)
            .agg(stats_by_category)
        )

    def history_affinity(self, histories: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the mean, max and min cosine similarity between each pair's category and each history's texts.

        A history has one row per entity and ``text``. Its key in ``histories`` is the prefix of its three
        output columns, which are null for entities with no texts.
        """
        summarize = self._per_entity if self._shared else self._per_pair
        summary_dfs = map_concurrently(
            self._pairs.sparkSession, summarize, histories.values()
        )
        result = self._pairs
        for prefix, summary_df in zip(histories, summary_dfs, strict=True):
            category_stats = F.col("summaries")[F.col(self._category)]
            columns = [
                category_stats[name].alias(prefix + name)
                for name in ("sim_mean", "sim_max", "sim_min")
            ]
            result = result.join(
                summary_df, summary_df.drop("summaries").columns, "left"
            ).select(*result.columns, *columns)
        return result
