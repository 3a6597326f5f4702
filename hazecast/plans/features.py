"""Training tables: calendar, lag and rolling features with row or hourly targets.

All features of a series come from one window specification (partitioned by
sensor, ordered by local time in microseconds). The hourly labels then come from the
hours of each day and the next ones, in the same partitions, so the whole table
is one exchange of the indexed observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.functions.timeparse import calendar_parts, epoch_micros
from hazecast.operators.windows import (
    hourly_gaps,
    lag_columns,
    lead_column,
    rolling_columns,
    row_ordinal,
    series_window,
    with_hourly_labels,
)
from hazecast.plans.observations import indexed_observations
from hazecast.plans.store import replace_table
from hazecast.schemas import HORIZONS, LAGS, ROLLING, VIEW_FEATURES, WEATHER_MEASURES
from hazecast.session import published_folder

KEYS = ["sensor_id"]
TS = "datetime_local"
#: what identifies a training row, and its AQI
BARE = [*KEYS, TS, "aqi"]
_ORDER = "_order"
_TIME = "_t"
# Window order key: time in microseconds times ORDER_SCALE plus the number of
# missing weather measures. A location's weather can hold two rows for one hour
# (one landing with a missing measure); the series then repeats that hour and
# the more complete row comes first, then the measures decide. Both rows carry
# the same reading and AQI, so hourly labels do not depend on this order.
ORDER_SCALE = 16
ROW_ORDER = [_ORDER] + WEATHER_MEASURES


def _ordered(indexed: DataFrame) -> DataFrame:
    missing = sum(F.col(c).isNull().cast("int") for c in WEATHER_MEASURES)
    return indexed.withColumn(_TIME, epoch_micros(TS)).withColumn(
        _ORDER, F.col(_TIME) * F.lit(ORDER_SCALE) + missing
    )


def _feature_columns() -> list:
    return (
        calendar_parts(TS)
        + lag_columns("aqi", KEYS, ROW_ORDER, LAGS)
        + rolling_columns("aqi", KEYS, ROW_ORDER, ROLLING, whole=True)
    )


def base_features(indexed: DataFrame) -> DataFrame:
    """Indexed observations with calendar, lag and rolling AQI features; no row dropped."""
    df = _ordered(indexed)
    return df.select(*indexed.columns, *_feature_columns())


def _is_complete(df: DataFrame) -> F.Column:
    """True for rows of ``df`` without a missing value in any column (NaN counts as missing)."""
    numbers = [c for c, kind in df.dtypes if kind in ("double", "float")]
    whole = F.lit(True)
    for c in df.columns:
        whole = whole & F.col(c).isNotNull() & (~F.isnan(c) if c in numbers else F.lit(True))
    return whole


def _all_labelled() -> F.Column:
    """True for rows with a label at every hour.

    Looking for a value that no AQI has gives null if the array holds a null, else false. That is much
    faster than a test of each element.
    """
    return F.array_contains("target_aqi", F.lit(-1)).isNotNull()


def complete_rows(df: DataFrame, array_cols: tuple[str, ...] = ()) -> DataFrame:
    """Rows without a missing value in any column (NaN counts as missing) or array element."""
    out = df.na.drop("any")
    for c in array_cols:
        out = out.where(F.forall(c, lambda x: x.isNotNull()))
    return out


def single_target(indexed: DataFrame, steps: int = HORIZONS) -> DataFrame:
    """Base features plus the AQI ``steps`` rows ahead, complete rows only."""
    df = _ordered(indexed)
    wide = df.select(
        *indexed.columns,
        *_feature_columns(),
        lead_column("aqi", KEYS, ROW_ORDER, steps, "target_aqi"),
    )
    return complete_rows(wide)


def labels(indexed: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """sensor_id, datetime_local and the array of AQI at exactly +1..+horizons hours."""
    return with_hourly_labels(indexed.select("sensor_id", TS, "aqi"), "aqi", KEYS, TS, horizons).drop("aqi")


def features_and_labels(indexed: DataFrame, horizons: int = HORIZONS) -> DataFrame:
    """Base features and hourly labels, before the complete-row filter."""
    return with_hourly_labels(base_features(indexed), "aqi", KEYS, TS, horizons)


def multi_horizon(indexed: DataFrame, horizons: int = HORIZONS, columns: list[str] | None = None) -> DataFrame:
    """The training table: features and hourly labels, complete rows only.

    With ``columns``, which must hold ``BARE``, only these and the labels are carried on; the rows are the same.

    A row with missing weather is left out last, so it still supplies lags,
    rolling values and labels to its neighbours. Of several complete rows of one sensor
    and hour only the first stays, so these two identify a row.
    """
    df = _ordered(indexed)
    featured = df.select(_ORDER, *indexed.columns, *_feature_columns())
    featured = featured.withColumn("_whole", _is_complete(featured))
    before = series_window(KEYS, ROW_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.last(F.when(F.col("_whole"), F.col(TS)), ignorenulls=True).over(before)
    first = featured.withColumn("_first", F.col("_whole") & ~earlier.eqNullSafe(F.col(TS))).drop("_whole", _ORDER)
    if columns:
        first = first.select(*columns, "_first")
    return with_hourly_labels(first, "aqi", KEYS, TS, horizons, keep="_first").where(_all_labelled())


def spread_labels(df: DataFrame, col: str = "target_aqi", horizons: int = HORIZONS) -> DataFrame:
    """The label array as columns ``{col}_1`` .. ``{col}_{horizons}``, in one select."""
    rest = [c for c in df.columns if c != col]
    return df.select(*rest, *[F.col(col)[h - 1].alias(f"{col}_{h}") for h in range(1, horizons + 1)])


def select_by_prefix(df: DataFrame, prefix: str = "target_aqi_") -> DataFrame:
    """The columns whose name starts with ``prefix`` followed by a number (labels, not ``target_aqi``)."""
    import re

    return df.select(df.colRegex(f"`{re.escape(prefix)}[0-9]+`"))


def survival(wide: DataFrame) -> DataFrame:
    """Per sensor: rows of ``features_and_labels`` before and after the complete-row filter."""
    whole = _is_complete(wide) & _all_labelled()
    # Rows that repeat a complete row's hour don't survive either.
    after = F.count_distinct(F.when(whole, F.col(TS)))
    counts = wide.groupBy("sensor_id").agg(F.count("*").alias("rows_before"), after.alias("rows_after"))
    return counts.withColumn("dropped", F.col("rows_before") - F.col("rows_after"))


def latest_features(featured: DataFrame, features: list[str] = VIEW_FEATURES) -> DataFrame:
    """Per sensor, keys and ``features`` of its latest row without a missing feature; of a repeated hour the first row."""
    full = featured.dropna(subset=[TS, *features])
    order = F.struct(TS, *[-F.col(c) for c in WEATHER_MEASURES])
    return full.groupBy("sensor_id").agg(F.max_by(F.struct(TS, *features), order).alias("r")).select("sensor_id", "r.*")


def column_nulls(df: DataFrame, array_col: str = "target_aqi", horizons: int = HORIZONS) -> DataFrame:
    """Missing values per column with the label array spread to target_aqi_1..h."""
    flat_cols = [c for c in df.columns if c != array_col]
    exprs = [F.count_if(F.col(c).isNull() | (F.isnan(c) if dict(df.dtypes)[c] == "double" else F.lit(False))).alias(c) for c in flat_cols]
    exprs += [F.count_if(F.col(array_col)[h - 1].isNull()).alias(f"{array_col}_{h}") for h in range(1, horizons + 1)]
    names = flat_cols + [f"{array_col}_{h}" for h in range(1, horizons + 1)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), *exprs)
    long = wide.unpivot(["_rows"], names, "column_name", "nulls")
    return long.select("column_name", F.col("nulls").cast("long"), F.col("_rows").alias("rows"))


# Jobs over a folder of landed tables -----------------------------------------------------------


def base_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Calendar, lag and rolling features of every indexed observation."""
    return base_features(indexed_observations(spark, root))


def single_target_features(spark: SparkSession, root: str) -> DataFrame:
    """The 29-column training table with the AQI 72 rows ahead."""
    return single_target(indexed_observations(spark, root))


def horizon_labels(spark: SparkSession, root: str) -> DataFrame:
    """AQI at exactly each of the next 72 hours of every indexed observation."""
    return labels(indexed_observations(spark, root))


def training_rows(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """The rows of the training table, computed anew and not stored; ``columns`` as in ``multi_horizon``."""
    return multi_horizon(indexed_observations(spark, root), columns=columns)


def multi_horizon_features(spark: SparkSession, root: str) -> DataFrame:
    """The training table of features and 72 hourly labels, written by sensor and time in place of the former one."""
    return replace_table(training_rows(spark, root), published_folder(spark, root, "multi_horizon_features"), ["sensor_id", TS])


def feature_row_survival(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor, rows before and after the complete-row filter."""
    return survival(features_and_labels(indexed_observations(spark, root)))


def feature_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the training table before its final filter."""
    return column_nulls(features_and_labels(indexed_observations(spark, root)))


def series_positions(spark: SparkSession, root: str) -> DataFrame:
    """Zero-based position and series length of every indexed observation."""
    df = _ordered(indexed_observations(spark, root))
    whole = Window.partitionBy(*KEYS)
    return df.select(
        "sensor_id",
        TS,
        row_ordinal(KEYS, ROW_ORDER, "position"),
        F.count(F.lit(1)).over(whole).alias("n"),
    )


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing hours in every series of indexed observations."""
    return hourly_gaps(indexed_observations(spark, root), KEYS, TS)
