"""Label encoding: integer codes, wide or sparse per-label counts, and one-hot indicator columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentloom.functions.names import clean_name, deduplicate_names, quoted
from talentloom.operators.ranking import with_row_number
from talentloom.operators.relational import unpivot_columns, lookup_join, union_with_tag
from talentloom.runtime import collect_at_most, create_local_df, materialize


class Label(NamedTuple):
    """A categorical value of an attribute, with its index in code point order and its feature column name."""

    attribute: str
    label: str
    code: int
    clean_name: str
    feature_name: str


def _distinct_labels(sources: Mapping[str, DataFrame]) -> DataFrame:
    label_dfs = {
        name: df.select(F.col(name).cast("string").alias("label"))
        for name, df in sources.items()
    }
    return union_with_tag(label_dfs, "attribute").dropna().distinct()


def build_vocabulary_table(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Build the same labels, codes and names as :meth:`Vocabulary.fit`, as a DataFrame with no size limit."""
    sanitized_name = F.regexp_replace(
        F.concat_ws("_", "attribute", "label"), r"[^\p{L}\p{N}]", "_"
    )
    coded_df = with_row_number(
        _distinct_labels(sources), ["label"], "code", by=["attribute"]
    )
    named_df = materialize(
        coded_df.withColumns(
            {"clean_name": sanitized_name, "_name": F.lower(sanitized_name)}
        )
    )
    ranked_df = with_row_number(
        named_df, ["attribute", "label"], "_holder", by=["_name"], first=1
    )

    # Duplicate names get suffixes starting at 2, skipping any suffix that would collide with another label's name.
    stem, suffix = (
        F.regexp_extract("_name", r"^(.*)_([2-9]|[1-9][0-9]{1,17})$", group)
        for group in (1, 2)
    )
    used_suffixes_df = (
        named_df.select(stem.alias("_name"), suffix.try_cast("long").alias("suffix"))
        .join(ranked_df.filter("_holder = 2"), "_name", "semi")
        .groupBy("_name")
        .agg(F.array_sort(F.collect_set("suffix")).alias("_taken"))
    )
    next_suffix = F.aggregate(
        "_taken", F.col("_holder"), lambda acc, used: acc + (used <= acc).cast("long")
    )
    unique_name = F.concat_ws(
        "_",
        "clean_name",
        F.when(F.col("_holder") > 1, F.coalesce(next_suffix, "_holder")),
    )
    return ranked_df.join(materialize(used_suffixes_df), "_name", "left").select(
        "attribute",
        "label",
        F.col("code").cast("int"),
        "clean_name",
        unique_name.alias("feature_name"),
    )


def _collect_labels(df: DataFrame) -> list:
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    rows = collect_at_most(df, limit)
    if rows is None:
        raise ValueError(
            f"More than {limit} labels would each become a column. Raise spark.sql.pivotMaxValues, "
            "or keep all counts in one column with sparse_counts."
        )
    return sorted(rows)


@dataclass(frozen=True)
class Vocabulary:
    """Labels that each map to a feature column. Persist and reuse it so training and scoring share a schema."""

    labels: tuple[Label, ...]

    @classmethod
    def fit(cls, sources: Mapping[str, DataFrame]) -> Vocabulary:
        """Fit a vocabulary on the distinct non-null labels of each attribute in its source DataFrame."""
        label_rows = _collect_labels(_distinct_labels(sources))
        names = [clean_name(f"{attribute}_{label}") for attribute, label in label_rows]
        next_codes = Counter()
        labels = []
        for (attribute, label), name, feature_name in zip(
            label_rows, names, deduplicate_names(names), strict=True
        ):
            labels.append(
                Label(attribute, label, next_codes[attribute], name, feature_name)
            )
            next_codes[attribute] += 1
        return cls(tuple(labels))

    @classmethod
    def from_frame(cls, df: DataFrame) -> Vocabulary:
        """Load a vocabulary from the output of :meth:`to_frame` or :func:`build_vocabulary_table`."""
        return cls(
            tuple(Label(*row) for row in _collect_labels(df.select(*Label._fields)))
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert the vocabulary to a DataFrame with one row per label."""
        schema = "attribute string, label string, code int, clean_name string, feature_name string"
        return create_local_df(spark, self.labels, schema)

    def of(self, *attributes: str) -> Vocabulary:
        """Return the subset of the vocabulary for the given attributes."""
        return Vocabulary(
            tuple(label for label in self.labels if label.attribute in attributes)
        )


def _has_label(label: Label) -> str:
    # Use a hex literal so that special characters in the label need no escaping.
    return f"CAST({quoted(label.attribute)} AS string) = CAST(X'{label.label.encode().hex()}' AS string)"


def label_counts(vocabulary: Vocabulary, value_col: str) -> list[Column]:
    """Return one aggregate expression per label, counting the non-null values in rows with that label.

    The count is null if the group has no rows with the label, and 0 if all of their values are null.
    """
    non_null_flag = f"CAST({quoted(value_col)} IS NOT NULL AS bigint)"
    return [
        F.expr(
            f"sum(CASE WHEN {_has_label(label)} THEN {non_null_flag} END) AS {quoted(label.feature_name)}"
        )
        for label in vocabulary.labels
    ]


def pivot_label_counts(
    df: DataFrame, entity_col: str, vocabulary: Vocabulary, value_col: str
) -> DataFrame:
    """Compute :func:`label_counts` with one row per entity, for a vocabulary of any size.

    Rows are aggregated by entity and label, then repartitioned by entity while still in long
    format, so the cost of neither step grows with the number of output columns.
    """
    if not vocabulary.labels:
        return df.select(entity_col).distinct()
    attributes = list(dict.fromkeys(label.attribute for label in vocabulary.labels))
    flagged_df = df.withColumn("_counted", F.col(value_col).isNotNull().cast("long"))
    pivot_key = F.concat_ws(":", "column_name", "value")
    return (
        unpivot_columns(flagged_df, attributes, "string", keep=[entity_col, "_counted"])
        .groupBy(entity_col, pivot_key.alias("_cell"))
        .agg(F.sum("_counted").alias("_counted"))
        .repartition(entity_col)
        .groupBy(entity_col)
        .pivot(
            "_cell", [f"{label.attribute}:{label.label}" for label in vocabulary.labels]
        )
        .sum("_counted")
        .toDF(entity_col, *[label.feature_name for label in vocabulary.labels])
    )


def build_sparse_counts(
    counts_df: DataFrame,
    entity_col: str,
    label_col: str,
    count_col: str,
    index_df: DataFrame,
    output_col: str,
) -> DataFrame:
    """Return one row per entity, with ``output_col`` mapping label index to count in ascending index order.

    ``counts_df`` has one row per entity and label, and ``index_df`` is a materialized lookup of each label's
    ``label_no``. Neither is collected to the driver, so there is no limit on the number of labels. Labels without
    an index, such as null, are omitted from the map.
    """
    entry = F.when(
        F.col("label_no").isNotNull(),
        F.struct("label_no", F.col(count_col).cast("long")),
    )
    joined_df = lookup_join(
        counts_df.select(entity_col, label_col, count_col), index_df, label_col, "left"
    )
    return joined_df.groupBy(entity_col).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias(output_col)
    )


def unpivot_label_counts(
    df: DataFrame, entity_col: str, vocabulary: Vocabulary
) -> DataFrame:
    """Unpivot wide counts into ``column_name``, ``attribute``, ``label`` and ``n``, dropping null counts.

    ``attribute`` and ``label`` are null for columns that are not in the vocabulary.
    """
    long_df = unpivot_columns(
        df,
        [name for name in df.columns if name != entity_col],
        "bigint",
        keep=[entity_col],
    )
    labels_df = vocabulary.to_frame(df.sparkSession).withColumnRenamed(
        "feature_name", "column_name"
    )
    return (
        long_df.filter("value IS NOT NULL")
        .join(F.broadcast(labels_df), "column_name", "left")
        .select(
            entity_col, "column_name", "attribute", "label", F.col("value").alias("n")
        )
    )


def one_hot_column_names(vocabulary: Vocabulary) -> list[str]:
    """Return the names of the columns added by :func:`one_hot_encode`."""
    return [label.feature_name for label in vocabulary.labels if label.code > 0]


def one_hot_encode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a 0/1 indicator column per label, dropping each attribute's first label as the reference category."""
    indicators = [
        f"IF({_has_label(label)}, 1, 0) AS {quoted(label.feature_name)}"
        for label in vocabulary.labels
        if label.code > 0
    ]
    return df.selectExpr("*", *indicators)


def index_labels(df: DataFrame, column: str, output_col: str) -> DataFrame:
    """Assign zero-based indices to a column's distinct non-null values in ascending order, at any cardinality."""
    return with_row_number(df.select(column).dropna().distinct(), [column], output_col)
