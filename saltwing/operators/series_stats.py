"""Time series aggregations: summary statistics, resampling, signal alignment, limit episodes and long-term trends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import named_struct, bucket_index
from saltwing.operators.runs import downsample_points, find_runs
from saltwing.operators.series import good_points, points
from saltwing.schema import (
    AIRCRAFT_KEYS,
    DAY_MS,
    MINUTE_MS,
    OPERATION_KEYS,
    SERIES_KEYS,
)
from saltwing.sources.workspace import checkpoint_to_shared_dir


def minute_no() -> Column:
    """Return a point's minute index within its operation."""
    return bucket_index(F.col("offset_ms"), MINUTE_MS).cast("int").alias("minute_no")


def summarise_series(chunks: DataFrame) -> DataFrame:
    """Return point counts, the offset range and statistics of good readings per series, including empty series."""
    good_reading = F.when(F.col("good"), F.col("reading"))
    return (
        points(chunks, keep_empty=True)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("position").alias("points"),
            F.count(good_reading).alias("good_points"),
            F.min("offset_ms").alias("first_offset_ms"),
            F.max("offset_ms").alias("last_offset_ms"),
            F.min(good_reading).alias("min_reading"),
            F.max(good_reading).alias("max_reading"),
            F.avg(good_reading).alias("mean_reading"),
            F.stddev_pop(good_reading).alias("stddev_reading"),
        )
    )


def compute_sensor_coverage(chunks: DataFrame) -> DataFrame:
    """Count, per aircraft and signal, how many of the aircraft's recorded operations have a good reading."""
    series = checkpoint_to_shared_dir(
        summarise_series(chunks).select(*SERIES_KEYS, "points", "good_points")
    )
    is_usable = F.col("good_points") > 0
    signal_stats = series.groupBy(*AIRCRAFT_KEYS, "id").agg(
        F.count_if(is_usable).alias("usable_operations"),
        F.sum("points").alias("points"),
        F.try_divide(F.sum("good_points"), F.sum("points")).alias("good_share"),
        F.max(F.when(is_usable, F.col("optime_ms"))).alias("last_usable_ms"),
    )
    operation_counts = series.groupBy(*AIRCRAFT_KEYS).agg(
        F.count_distinct("optime_ms").alias("operations")
    )
    return signal_stats.join(operation_counts, AIRCRAFT_KEYS).select(
        *AIRCRAFT_KEYS,
        "id",
        "operations",
        "usable_operations",
        "points",
        "good_share",
        "last_usable_ms",
    )


def resample_by_minute(chunks: DataFrame) -> DataFrame:
    """Aggregate good points to one row per series and minute, omitting minutes that have none."""
    return (
        good_points(chunks)
        .groupBy(*SERIES_KEYS, minute_no())
        .agg(
            F.count("*").alias("points"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.avg("reading").alias("mean_reading"),
            F.max(F.struct("offset_ms", "reading"))["reading"].alias("last_reading"),
        )
    )


def align_signals(
    chunks: DataFrame,
    columns: Mapping[str, str],
    tick_ms: int = 30_000,
    max_age_ms: int = MINUTE_MS,
) -> DataFrame:
    """Forward-fill good readings onto a common time grid. `columns` maps each output column to its signal id.

    A reading is filled for at most `max_age_ms`, so each point explodes into only a few ticks and no sort is needed.
    """
    offset = F.col("offset_ms").cast("long")
    first_tick = bucket_index(offset + (tick_ms - 1), tick_ms)
    last_tick = bucket_index(offset + max_age_ms, tick_ms)
    ticks = F.when(
        first_tick <= last_tick,
        F.sequence(first_tick * tick_ms, last_tick * tick_ms, F.lit(tick_ms)),
    )
    candidates = good_points(
        chunks.where(F.col("id").isin(*columns.values()))
    ).withColumn("tick_ms", F.explode(ticks))
    latest_readings = (
        F.max(F.when(F.col("id") == signal, F.struct("offset_ms", "reading")))[
            "reading"
        ].alias(name)
        for name, signal in columns.items()
    )
    return candidates.groupBy(*OPERATION_KEYS, "tick_ms").agg(*latest_readings)


def find_limit_episodes(
    chunks: DataFrame, limit: float, max_gap_ms: int = MINUTE_MS
) -> DataFrame:
    """Find maximal runs of samples above `limit` per series, with each run's peak and the peak's earliest offset."""
    exceeds_limit = F.col("reading") > limit
    peak_sort_key = named_struct(
        reading=F.max("reading"), earliness=F.bitwise_not(F.min("offset_ms"))
    )
    samples = downsample_points(
        chunks,
        F.col("good"),
        exceeds_limit,
        F.bool_or(exceeds_limit).alias("state"),
        peak_sort_key.alias("top"),
    )
    episodes = find_runs(
        samples, SERIES_KEYS, max_gap_ms, {"samples": F.sum, "top": F.max}
    ).where("state")
    peak = F.col("top.reading").alias("peak")
    peak_ms = F.bitwise_not("top.earliness").alias("peak_ms")
    return episodes.select(*SERIES_KEYS, "from_ms", "to_ms", "samples", peak, peak_ms)


def fit_signal_trends(chunks: DataFrame, min_operations: int = 3) -> DataFrame:
    """Fit a least-squares slope per day to the per-operation mean readings of each aircraft and signal."""
    operation_means = (
        good_points(chunks).groupBy(*SERIES_KEYS).agg(F.avg("reading").alias("level"))
    )
    slope = F.when(
        F.min("level") < F.max("level"), F.regr_slope("level", "optime_ms") * DAY_MS
    ).otherwise(0.0)
    trends = operation_means.groupBy(*AIRCRAFT_KEYS, "id").agg(
        F.count("*").alias("operations"),
        F.avg("level").alias("mean_level"),
        slope.alias("slope_per_day"),
        F.max_by("level", "optime_ms").alias("latest_level"),
    )
    return trends.where(F.col("operations") >= min_operations)
