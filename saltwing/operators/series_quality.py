"""Data quality checks for stored series: corrupt chunks, overlapping chunks, gaps and runs of invalid values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import (
    key_hex,
    matching_condition_names,
    named_struct,
    bucket_index,
)
from saltwing.operators.ordering import range_join
from saltwing.operators.runs import downsample_points, find_runs
from saltwing.operators.series import (
    POINT_LISTS,
    is_good,
    point_count,
    point_list,
    with_decoded_arrays,
)
from saltwing.schema import MINUTE_MS, SERIES_KEYS
from saltwing.sources.workspace import checkpoint_to_shared_dir


def audit_chunks(chunks: DataFrame) -> DataFrame:
    """Return one row per chunk and `finding` for arrays that are corrupt or inconsistent with each other or the key."""
    offsets = F.col("offsets")
    offset_count = F.col("offset_count")
    counts = {
        "offset_count": point_count(),
        "value_count": F.shiftright(F.length("value_bytes"), 2),
        "flag_count": F.length("flag_bytes"),
    }
    checks = {
        "empty": offset_count == 0,
        "ragged": (F.length("offset_bytes") % 4 != 0)
        | (F.length("value_bytes") % 4 != 0),
        "value_count": F.col("value_count") != offset_count,
        "flag_count": F.col("flag_count") != offset_count,
        "unsorted": F.sort_array(offsets) != offsets,
        "key_offset": F.col("key_offset_ms") != F.coalesce(F.get(offsets, 0), F.lit(0)),
    }
    chunks_with_counts = with_decoded_arrays(chunks).withColumns(counts)
    return chunks_with_counts.select(
        key_hex(), F.explode(matching_condition_names(checks)).alias("finding"), *counts
    )


def find_overlapping_chunks(chunks: DataFrame) -> DataFrame:
    """Find pairs of chunks in a series whose time spans overlap, and count their shared offsets and conflicting readings."""
    pair_cols = ["first_key", "second_key", "from_ms", "to_ms"]
    pair_members = checkpoint_to_shared_dir(_find_overlapping_spans(chunks)).withColumn(
        "row_key", F.explode(F.array("first_key", "second_key"))
    )
    # Decode before joining to the pairs, so each chunk is decoded only once.
    decoded = with_decoded_arrays(
        chunks.join(pair_members, "row_key", "left_semi")
    ).select("row_key", *POINT_LISTS)
    pair_points = decoded.join(pair_members, "row_key").select(
        *pair_members.columns, F.explode(point_list()).alias("point")
    )
    overlap_points = pair_points.select("*", "point.*").where(
        "offset_ms BETWEEN from_ms AND to_ms"
    )
    in_first_chunk = F.col("row_key") == F.col("first_key")
    is_valid = is_good(F.col("point"))
    valid_reading = F.when(is_valid, F.col("reading"))
    both_valid = F.bool_or(is_valid & in_first_chunk) & F.bool_or(
        is_valid & ~in_first_chunk
    )
    per_offset = overlap_points.groupBy(*pair_cols, "offset_ms").agg(
        (F.bool_or(in_first_chunk) & F.bool_or(~in_first_chunk)).alias("shared"),
        (both_valid & (F.min(valid_reading) < F.max(valid_reading))).alias("conflict"),
    )
    per_pair = per_offset.groupBy(*pair_cols).agg(
        F.count_if("shared").alias("shared_offsets"),
        F.count_if("conflict").alias("conflicts"),
    )
    hex_keys = F.hex("first_key").alias("first_hex"), F.hex("second_key").alias(
        "second_hex"
    )
    return per_pair.select(*hex_keys, "from_ms", "to_ms", "shared_offsets", "conflicts")


def find_recording_gaps(chunks: DataFrame, min_gap_ms: int = MINUTE_MS) -> DataFrame:
    """Find consecutive offsets in a series that are more than `min_gap_ms` apart.

    Each chunk is first reduced to intervals without such gaps, so individual points are never shuffled.
    """
    # Intervals that start in the same bucket have no gap between them. 32-bit offsets span 71,584 one-minute buckets,
    # which bounds the number of rows per series in the window.
    intervals = (
        _find_contiguous_intervals(chunks, min_gap_ms)
        .groupBy(*SERIES_KEYS, bucket_index(F.col("start"), min_gap_ms))
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    preceding_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidate_gaps = intervals.select(
        *SERIES_KEYS,
        F.max("end").over(preceding_window).alias("from_ms"),
        F.col("start").alias("to_ms"),
    )
    gap_ms = F.col("to_ms").cast("long") - F.col("from_ms")
    return candidate_gaps.withColumn("gap_ms", gap_ms).where(gap_ms > min_gap_ms)


def find_invalid_runs(chunks: DataFrame) -> DataFrame:
    """Find maximal runs of offsets with no valid point, along with the offset at which the sensor recovered."""
    samples = downsample_points(
        chunks, F.lit(True), ~F.col("good"), F.bool_or("good").alias("state")
    )
    invalid_runs = find_runs(samples, SERIES_KEYS, measures={"samples": F.sum}).where(
        "NOT state"
    )
    return invalid_runs.select(
        *SERIES_KEYS,
        "from_ms",
        "to_ms",
        "samples",
        F.col("next_ms").alias("recovered_ms"),
    )


def _find_contiguous_intervals(chunks: DataFrame, max_gap_ms: int) -> DataFrame:
    """Return the `start` and `end` of each maximal run of a chunk's offsets that are at most `max_gap_ms` apart."""
    sorted_offsets = F.col("ordered")

    def find_boundary_offsets(step: int) -> Column:
        def is_boundary(offset: Column, index: Column) -> Column:
            return F.coalesce(
                F.abs(offset.cast("long") - F.get(sorted_offsets, index + step))
                > max_gap_ms,
                F.lit(True),
            )

        return F.filter(sorted_offsets, is_boundary)

    intervals = F.arrays_zip(
        find_boundary_offsets(-1).alias("start"), find_boundary_offsets(1).alias("end")
    )
    offsets_df = with_decoded_arrays(chunks).select(
        *SERIES_KEYS, F.sort_array("offsets").alias("ordered")
    )
    return offsets_df.select(*SERIES_KEYS, F.inline(intervals))


def _find_overlapping_spans(chunks: DataFrame) -> DataFrame:
    """Find overlapping chunk pairs. Sorted by start, a chunk's later overlaps form a range, avoiding an all-pairs join."""
    spans = with_decoded_arrays(chunks.where(point_count() > 0)).select(
        *SERIES_KEYS,
        "row_key",
        F.array_min("offsets").alias("from_ms"),
        F.array_max("offsets").alias("to_ms"),
    )

    def build_sort_key(start: Column, row_key: Column) -> Column:
        return named_struct(
            series=F.struct(*SERIES_KEYS), start=start.cast("long"), row_key=row_key
        )

    later_spans = spans.select(
        build_sort_key(F.col("from_ms"), F.col("row_key")).alias("key"),
        "row_key",
        "from_ms",
        "to_ms",
    )
    earlier_spans = spans.select(
        F.col("row_key").alias("earlier_key"),
        F.col("to_ms").alias("earlier_to_ms"),
        build_sort_key(F.col("from_ms"), F.concat("row_key", F.lit(b"\x00"))).alias(
            "low"
        ),
        build_sort_key(F.col("to_ms").cast("long") + 1, F.lit(b"")).alias("high"),
    )
    return range_join(later_spans, earlier_spans).select(
        F.least("earlier_key", "row_key").alias("first_key"),
        F.greatest("earlier_key", "row_key").alias("second_key"),
        "from_ms",
        F.least("earlier_to_ms", "to_ms").alias("to_ms"),
    )
