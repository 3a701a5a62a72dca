"""Jobs that decode, validate and aggregate the stored sensor series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.operators import series, series_quality, series_stats
from saltwing.operators.load_cycles import count_cycles
from saltwing.operators.normal_bands import compute_normal_bands
from saltwing.schema import MINUTE_MS, ROTOR_SPEED, TEMPERATURE, TORQUE, TORQUE_LIMIT
from saltwing.sources.exports import read_export
from saltwing.sources.kinds import MERGED_SERIES, POINTS
from saltwing.sources.warehouse import Warehouse


def series_chunk_decode(spark: SparkSession, dataset: str) -> DataFrame:
    """Decode the binary payloads of the latest series rows into numeric arrays, exactly as recorded.

    Nothing is sorted, aligned or filtered, and rows with a malformed key are kept. `wide_flags` is for recorders with
    16-bit flags.
    """
    rows = series.with_decoded_arrays(
        series.get_latest_rows(read_export(spark, dataset, "param_store"))
    )
    return rows.select(
        key_hex(),
        "param_id",
        "offsets",
        "float_values",
        "int_values",
        "flags",
        "wide_flags",
    )


def series_points(spark: SparkSession, dataset: str) -> DataFrame:
    """Write the series table in long format, one row per point, for tools that do not support arrays.

    Invalid points are included with their flag.
    """
    points = series.range_partition_points(_read_chunks(spark, dataset))
    timestamped_points = points.withColumn(
        "ts_ms", F.col("optime_ms") + F.col("offset_ms")
    )
    table = (
        Warehouse.fresh(spark)
        .table("points")
        .create()
        .upsert(timestamped_points, POINTS, ranged=True)
    )
    return table.read().select(key_hex(), "*").drop("row_key", "region")


def series_merge(spark: SparkSession, dataset: str) -> DataFrame:
    """Write each series as one row, merging its chunks into time-ordered arrays.

    All points are kept, even where chunks overlap. Points with the same offset are ordered by row key.
    """
    merged = series.merge_series(_read_chunks(spark, dataset))
    return (
        Warehouse.fresh(spark)
        .table("merged_series")
        .create()
        .upsert(merged, MERGED_SERIES)
        .read()
    )


def series_segments(
    spark: SparkSession, dataset: str, segment_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Merge each series into segments (ten minutes by default) to keep arrays small for long recordings."""
    return series.merge_in_segments(_read_chunks(spark, dataset), segment_ms)


def series_chunk_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """List the chunks that fail validation, with the reasons.

    The findings are 'empty', 'ragged' (trailing bytes), 'value_count' and 'flag_count' (not one per offset),
    'unsorted', and 'key_offset' (the offset in the key differs from the first offset).
    """
    return series_quality.audit_chunks(_read_chunks(spark, dataset))


def series_chunk_overlaps(spark: SparkSession, dataset: str) -> DataFrame:
    """List the chunk pairs that overlap in time within a series, to distinguish duplicates from conflicts.

    `conflicts` counts the shared offsets where both chunks have a valid value and the values differ.
    """
    return series_quality.find_overlapping_chunks(_read_chunks(spark, dataset))


def series_gaps(
    spark: SparkSession, dataset: str, min_gap_ms: int = MINUTE_MS
) -> DataFrame:
    """List recording gaps longer than `min_gap_ms` between consecutive points of a series."""
    return series_quality.find_recording_gaps(_read_chunks(spark, dataset), min_gap_ms)


def series_invalid_runs(spark: SparkSession, dataset: str) -> DataFrame:
    """List sensor outages: runs of recorded offsets that have no valid point.

    `recovered_ms` is the first offset after the run, or null if the run reaches the end of the series.
    """
    return series_quality.find_invalid_runs(_read_chunks(spark, dataset))


def series_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Summarise each series in one row: its length, and the central tendency and spread of its valid values."""
    return series_stats.summarise_series(_read_chunks(spark, dataset))


def sensor_coverage(spark: SparkSession, dataset: str) -> DataFrame:
    """Report data coverage and last-seen time per aircraft and sensor, to identify sensors that need replacing."""
    return series_stats.compute_sensor_coverage(_read_chunks(spark, dataset))


def series_resample(spark: SparkSession, dataset: str) -> DataFrame:
    """Downsample the valid points of each series to one-minute buckets, for overviews of whole operations.

    Minutes with no valid points are omitted.
    """
    return series_stats.resample_by_minute(_read_chunks(spark, dataset))


def series_align(
    spark: SparkSession,
    dataset: str,
    tick_ms: int = 30_000,
    max_age_ms: int = MINUTE_MS,
) -> DataFrame:
    """Align torque, temperature and rotor speed on a common time grid so they can be compared row by row.

    Each signal's last valid value is forward-filled for at most `max_age_ms`; nothing is interpolated.
    """
    columns = {"torque": TORQUE, "temperature": TEMPERATURE, "rotor_speed": ROTOR_SPEED}
    return series_stats.align_signals(
        _read_chunks(spark, dataset, *columns.values()), columns, tick_ms, max_age_ms
    )


def series_limit_episodes(
    spark: SparkSession, dataset: str, signal: str = TORQUE, limit: float = TORQUE_LIMIT
) -> DataFrame:
    """List the episodes in which a signal (torque by default) exceeded a limit, with their peak values.

    An episode ends at a value at or below the limit, or at a gap of more than a minute.
    """
    return series_stats.find_limit_episodes(
        _read_chunks(spark, dataset, signal), limit
    ).drop("id")


def torque_cycle_counts(
    spark: SparkSession, dataset: str, band_width: float = 5.0, top_band: int = 20
) -> DataFrame:
    """Count torque cycles per aircraft and range band with the rainflow method, to assess drivetrain fatigue.

    A cycle's band is its range divided by `band_width`, rounded down and capped at `top_band`.
    """
    return count_cycles(
        _read_chunks(spark, dataset, TORQUE), band_width, top_band
    ).drop("id")


def signal_trends(spark: SparkSession, dataset: str) -> DataFrame:
    """Fit a linear trend to the per-operation means of each aircraft and signal; a slope may indicate wear.

    A trend requires at least three operations.
    """
    return series_stats.fit_signal_trends(_read_chunks(spark, dataset))


def signal_normal_bands(
    spark: SparkSession, dataset: str, deviations: float = 3.0
) -> DataFrame:
    """Compute the normal range of each signal per fleet, excluding spikes and error codes.

    Uses iterative sigma clipping: values more than `deviations` standard deviations from the mean are dropped until no
    outliers remain.
    """
    return compute_normal_bands(
        series.good_points(_read_chunks(spark, dataset)), deviations
    )


def _read_chunks(spark: SparkSession, dataset: str, *signals: str) -> DataFrame:
    return series.extract_chunks(read_export(spark, dataset, "param_store"), signals)
