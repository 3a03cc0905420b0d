"""Feature engineering for periodic time series, such as hours per month or lessons per year.

The calendar is the set of distinct periods in the table. A period's *age* is its zero-based rank in that
calendar, latest first, so age 0 is the same period for every entity. Rows with the same entity and
period must be exact duplicates; they are counted once.

Trailing features are SQL aggregates over one row per age, with the columns ``age``, ``value``
and ``previous`` (the value one period earlier). A window of size ``w`` covers ages 0 to ``w - 1``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentloom.functions.names import quoted
from talentloom.functions.vectors import constant_array
from talentloom.operators.ranking import with_row_number
from talentloom.operators.relational import cross_join_dimension

Features = Mapping[str, str]

# Keeps ratios finite for a constant or all-zero series.
_EPSILON = "1e-6"


def _collect_observations(
    df: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    # collect_set deduplicates map-side, and each entity's set is bounded by the calendar size.
    return df.groupBy(entity_col).agg(
        F.collect_set(F.struct(period_col, value_col)).alias("_reports")
    )


def deduplicate_periods(
    df: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Drop duplicate rows, leaving the result partitioned by entity so that grouping by it needs no second shuffle."""
    return _collect_observations(df, entity_col, period_col, value_col).select(
        entity_col, F.inline("_reports")
    )


def fill_missing_periods(
    df: DataFrame, entity_col: str, period_col: str, value_col: str
) -> DataFrame:
    """Return one row per entity and calendar period, with its ``age`` and a ``reported`` flag.

    Gaps are filled after the only large shuffle, so the dense grid is never shuffled.
    """
    calendar = with_row_number(
        df.select(period_col).distinct(), [F.desc(period_col)], "age"
    )
    observations = _collect_observations(
        df, entity_col, period_col, value_col
    ).withColumn("_reports", F.map_from_entries("_reports"))
    return cross_join_dimension(observations, calendar).select(
        entity_col,
        period_col,
        F.col("age").cast("int"),
        F.map_contains_key("_reports", F.col(period_col)).alias("reported"),
        F.col("_reports")[F.col(period_col)].alias(value_col),
    )


def get_latest_periods(df: DataFrame, period_col: str, num_periods: int) -> DataFrame:
    """Return the latest ``num_periods`` distinct non-null periods (ages 0 to ``num_periods - 1``)."""
    return (
        df.select(period_col)
        .dropna()
        .distinct()
        .orderBy(F.desc(period_col))
        .limit(num_periods)
    )


def find_rows_outside_calendar(
    calendar: DataFrame, df: DataFrame, period_col: str, num_periods: int
) -> DataFrame:
    """Return the rows whose period is in :func:`get_latest_periods` of ``df`` but not in an earlier ``calendar``."""
    missing_periods = (
        get_latest_periods(df, period_col, num_periods).subtract(calendar).collect()
    )
    return df.filter(F.col(period_col).isin([row[0] for row in missing_periods]))


def build_lag_snapshot(
    df: DataFrame,
    entity_col: str,
    period_col: str,
    value_col: str,
    num_lags: int,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Pivot each entity's values at ages 0 to ``num_lags - 1`` into the columns ``lag_0``, ``lag_1`` and so on.

    Uses a single aggregation and no dense grid. Entities with only older rows are kept, with null lags. Pass a
    ``calendar`` from :func:`get_latest_periods` of an earlier table to reuse its ages; other periods are then ignored.
    """
    latest_periods = sorted(
        (calendar or get_latest_periods(df, period_col, num_lags)).collect(),
        reverse=True,
    )
    periods_by_age = constant_array(
        [row[0] for row in latest_periods],
        df.schema[period_col].dataType.simpleString(),
    )
    with_age_df = df.withColumn(
        "_age", F.array_position(periods_by_age, F.col(period_col)) - 1
    )
    lags = [
        F.expr(f"max(CASE WHEN _age = {age} THEN {quoted(value_col)} END) AS lag_{age}")
        for age in range(num_lags)
    ]
    return with_age_df.groupBy(entity_col).agg(*lags)


def with_growth_ratios(snapshot: DataFrame, num_lags: int) -> DataFrame:
    """Add period-over-period ratios and the counts of increases (``rises``) and decreases (``falls``)."""
    lag_pairs = [(f"lag_{age}", f"lag_{age + 1}") for age in range(num_lags - 1)]
    ratios = [
        f"try_divide({newer}, {older}) AS ratio_{age}"
        for age, (newer, older) in enumerate(lag_pairs)
    ]
    deltas = f"array({', '.join(f'{newer} - {older}' for newer, older in lag_pairs)})"
    return snapshot.selectExpr(
        "*",
        *ratios,
        f"size(filter({deltas}, x -> x > 0)) AS rises",
        f"size(filter({deltas}, x -> x < 0)) AS falls",
    )


def compute_trailing_features(
    snapshot: DataFrame, entity_col: str, features: Features
) -> DataFrame:
    """Evaluate trailing features for each row of a :func:`build_lag_snapshot` result, without another shuffle."""
    lag_cols = [column for column in snapshot.columns if column.startswith("lag_")]
    lag_structs = ", ".join(
        f"named_struct('age', {age}, 'value', double({lag}), 'previous', double({previous}))"
        for age, (lag, previous) in enumerate(
            zip(lag_cols, [*lag_cols[1:], "NULL"], strict=True)
        )
    )
    return (
        snapshot.selectExpr(quoted(entity_col), f"inline(array({lag_structs}))")
        .groupBy(entity_col)
        .agg(*[F.expr(f"{sql} AS {quoted(name)}") for name, sql in features.items()])
    )


def value_at(age: int) -> str:
    """Return the SQL aggregate that selects the value at the given age."""
    return f"max(CASE WHEN age = {age} THEN value END)"


def _value_in_window(window: int, first_age: int = 0) -> str:
    return f"CASE WHEN age >= {first_age} AND age < {window} THEN value END"


def _window_mean(window: int) -> str:
    return f"avg({_value_in_window(window)})"


def trailing_stats(window: int) -> Features:
    """Compute the mean, sample standard deviation, max, min, range and number of missing periods."""
    values = _value_in_window(window)
    return {
        f"mean_{window}": _window_mean(window),
        f"std_{window}": f"stddev_samp({values})",
        f"max_{window}": f"max({values})",
        f"min_{window}": f"min({values})",
        f"range_{window}": f"max({values}) - min({values})",
        f"missing_{window}": f"int({window} - count({values}))",
    }


def trailing_deviation(window: int) -> Features:
    """Compute the latest value's difference from the window mean, and its z-score."""
    deviation = f"{value_at(0)} - {_window_mean(window)}"
    return {
        f"diff_mean_{window}": deviation,
        f"zscore_{window}": f"({deviation}) / (stddev_samp({_value_in_window(window)}) + {_EPSILON})",
    }


def trailing_change(window: int, with_ratio: bool = False) -> Features:
    """Compute the latest value minus the oldest value in the window, and optionally their ratio."""
    latest, oldest = value_at(0), value_at(window - 1)
    ratio = (
        {f"change_ratio_{window}": f"try_divide({latest}, {oldest})"}
        if with_ratio
        else {}
    )
    return {f"change_{window}": f"{latest} - {oldest}", **ratio}


def trailing_count(window: int, first_age: int = 0) -> Features:
    """Count the non-null values from ``first_age`` to the end of the window."""
    return {f"points_{window}": f"int(count({_value_in_window(window, first_age)}))"}


def trailing_slope(
    window: int, chronological: bool = False, first_age: int = 0
) -> Features:
    """Compute the least-squares slope: 0 for a single point, null for an empty window.

    Values are regressed on age, so an increasing series has a negative slope. Set ``chronological`` to regress on time.
    """
    values = _value_in_window(window, first_age)
    slope = f"regr_slope({values}, {'-age' if chronological else 'age'})"
    return {
        f"slope_{window}": f"CASE WHEN count({values}) = 1 THEN 0D ELSE {slope} END"
    }


def trailing_flags(window: int, high: float = 1.3, low: float = 0.7) -> Features:
    """Compute 0/1 flags for whether the latest value's ratio to the window mean is above ``high`` or below ``low``."""
    ratio = f"try_divide({value_at(0)}, {_window_mean(window)} + {_EPSILON})"
    return {
        f"over_{window}": f"IF({ratio} > {high}, 1, 0)",
        f"under_{window}": f"IF({ratio} < {low}, 1, 0)",
    }


def trailing_ewm(window: int, span: int = 3, chronological: bool = False) -> Features:
    """Compute the exponentially weighted mean, weighting the oldest value most, or the latest if ``chronological``."""
    weight_base = (span + 1) / (span - 1)
    values = _value_in_window(window)
    weight = f"pow({weight_base}, {'-age' if chronological else f'age - {window}'})"
    total_weight = f"sum(CASE WHEN {values} IS NOT NULL THEN {weight} END)"
    return {f"ewm_{window}": f"try_divide(sum({values} * {weight}), {total_weight})"}


def moving_average_cross(short_window: int, long_window: int) -> Features:
    """Compute the short moving average minus the long moving average."""
    return {
        f"cross_{short_window}_{long_window}": f"{_window_mean(short_window)} - {_window_mean(long_window)}"
    }


def spike_count(threshold: float = 20, first_age: int = 1) -> Features:
    """Count the absolute period-over-period changes that exceed ``threshold``, at ages ``first_age`` and older."""
    return {
        "spikes": f"int(count_if(age >= {first_age} AND abs(value - previous) > {threshold}))"
    }


def trend_direction(window: int = 6) -> Features:
    """Compute the trend direction: 1 if the window has more increases than decreases, -1 if fewer, otherwise 0."""
    net_increases = (
        f"sum(CASE WHEN age < {window - 1} THEN signum(value - previous) END)"
    )
    return {f"direction_{window}": f"int(coalesce(signum({net_increases}), 0))"}


def compute_series_features(
    df: DataFrame,
    entity_col: str,
    period_col: str,
    value_col: str,
    windows: Sequence[int] = (3, 6, 12, 24, 36),
    short_windows: Sequence[int] = (3, 6),
    chronological: bool = False,
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Compute all trailing features in one shuffle: 13 per window, plus crossovers, spike count and trend direction."""
    max_window = max(windows)
    features = {}
    for window in windows:
        features |= trailing_stats(window)
        features |= trailing_deviation(window)
        features |= trailing_change(window)
        features |= trailing_slope(window, chronological)
        features |= trailing_flags(window)
        features |= trailing_ewm(window, chronological=chronological)
    for short_window in short_windows:
        features |= moving_average_cross(short_window, max_window)
    features |= spike_count()
    features |= trend_direction()
    return compute_trailing_features(
        build_lag_snapshot(df, entity_col, period_col, value_col, max_window, calendar),
        entity_col,
        features,
    )
