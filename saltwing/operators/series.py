"""Decode stored sensor series from packed chunks into arrays, points and merged series.

A chunk is the latest version of a row with a well-formed key, and a series is all chunks of one operation and
signal. A chunk has one point per offset. A point is valid (`good`) if its flag is set and its value is finite.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import bucket_index, with_columns_computed_once
from saltwing.functions.keys import filter_well_formed_keys
from saltwing.functions.packed import (
    float32_array,
    int32_array,
    uint8_array,
    uint16_array,
)
from saltwing.schema import (
    FLOAT_PARAM_ID,
    PAYLOAD_COLUMNS,
    SERIES_KEYS,
    SERIES_QUALIFIERS,
)
from saltwing.sources.key_ranges import repartition_by_key_range

# Maps each parallel array column of a decoded chunk or merged series to its field name in the point struct.
POINT_LISTS = {"offsets": "offset_ms", "readings": "reading", "flags": "flag"}

# Bytes per point in each packed column.
_POINT_BYTES = {"offset_bytes": 4, "value_bytes": 4, "flag_bytes": 1}

# Range partitioning balances row counts, so chunks are split into slices of at most this many points to avoid skew.
POINTS_PER_PIECE = 256


def get_latest_rows(series_rows: DataFrame) -> DataFrame:
    """Return the latest version of each row. Each column is aggregated separately to allow column pruning."""
    latest_cols = (
        F.max_by(name, "written_at").alias(name) for name in SERIES_QUALIFIERS
    )
    return series_rows.groupBy("row_key").agg(
        F.max("written_at").alias("written_at"), *latest_cols
    )


def extract_chunks(series_rows: DataFrame, signals: Sequence[str] = ()) -> DataFrame:
    """Return the chunks with their parsed key fields, optionally filtered to the given signals."""
    if not signals:
        return filter_well_formed_keys(get_latest_rows(series_rows))
    # Pre-filter on the raw key to drop nearly all other signals before the shuffle, then filter exactly on the parsed id.
    key_contains_signal = reduce(
        or_,
        (F.col("row_key").cast("string").contains(f"|{signal}|") for signal in signals),
    )
    return extract_chunks(series_rows.where(key_contains_signal)).where(
        F.col("id").isin(*signals)
    )


def point_count() -> Column:
    """Return the number of points in a row without decoding them."""
    return F.shiftright(F.length("offset_bytes"), 2)


def with_decoded_arrays(df: DataFrame) -> DataFrame:
    """Decode the packed columns. Spark runs only the decoders whose result is used.

    Adds `offsets`, `flags` and `wide_flags` (the flags as 16-bit integers); `float_values` or `int_values`, depending on
    the row's parameter id; and `readings`, which holds those values cast to double. The arrays may differ in length.
    """
    is_float_param = F.col("param_id") == FLOAT_PARAM_ID
    decoded = df.withColumns(
        {
            "offsets": int32_array(F.col("offset_bytes")),
            "float_values": float32_array(F.when(is_float_param, F.col("value_bytes"))),
            "int_values": int32_array(F.when(~is_float_param, F.col("value_bytes"))),
            "flags": uint8_array(F.col("flag_bytes")),
            "wide_flags": uint16_array(F.col("flag_bytes")),
        }
    )
    double_arrays = (
        F.col(name).cast("array<double>") for name in ("float_values", "int_values")
    )
    return decoded.withColumn("readings", F.coalesce(*double_arrays))


def point_list() -> Column:
    """Return a decoded chunk's points as an array of structs. Missing values and flags are null; extras are dropped."""
    return F.slice(_zip_points(), 1, F.size("offsets"))


def is_good(point: Column) -> Column:
    """Check whether a point is valid. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.coalesce(
        (point["flag"] != 0) & (F.abs(point["reading"]) < math.inf), F.lit(False)
    )


def points(chunks: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode to one row per point, replacing the packed bytes with `position`, `offset_ms`, `reading`, `flag` and `good`.

    With `keep_empty`, an empty chunk produces one row with a null position, so its series still appears in the output.
    """
    passthrough_cols = [
        name for name in chunks.columns if name not in PAYLOAD_COLUMNS.values()
    ]
    exploded = with_decoded_arrays(chunks).select(
        *passthrough_cols, F.posexplode_outer(point_list()).alias("position", "point")
    )
    flattened = exploded.select(
        *passthrough_cols, "position", "point.*", is_good(F.col("point")).alias("good")
    )
    return flattened if keep_empty else flattened.where("position IS NOT NULL")


def range_partition_points(chunks: DataFrame) -> DataFrame:
    """Return `points` range partitioned by row key and position for writing. A long chunk can span several partitions.

    The data is partitioned and sorted while still packed, so individual points are never shuffled.
    """
    total_points = chunks.agg(F.sum(point_count())).first()[0] or 0
    slice_starts = F.sequence(
        F.lit(0), F.greatest(point_count() - 1, F.lit(0)), F.lit(POINTS_PER_PIECE)
    )
    start = F.col("_start")
    sliced_cols = {
        name: F.substring(name, start * size + 1, POINTS_PER_PIECE * size)
        for name, size in _POINT_BYTES.items()
    }
    slices = chunks.withColumn("_start", F.explode(slice_starts)).withColumns(
        sliced_cols
    )
    sorted_slices = repartition_by_key_range(
        slices, "row_key", "_start", unfolded=total_points
    ).sortWithinPartitions("row_key", "_start")
    return (
        points(sorted_slices)
        .withColumn("position", start + F.col("position"))
        .drop("_start")
    )


def good_points(chunks: DataFrame) -> DataFrame:
    """Return the series keys, `offset_ms` and `reading` of each valid point."""
    return points(chunks).where("good").select(*SERIES_KEYS, "offset_ms", "reading")


def merge_series(chunks: DataFrame) -> DataFrame:
    """Return one row per series with all its points as parallel arrays, sorted by offset, row key and position.

    A row holds one signal of one operation. For recordings too long for one row, see `merge_in_segments`.
    """
    count = F.size("offsets")
    indices = F.slice(F.sequence(F.lit(0), count), 1, count)
    merged = _concat_chunks(chunks).withColumn(
        "points", F.sort_array(_zip_points(indices))
    )
    return merged.select(*SERIES_KEYS, "chunks", *_unzip_points())


def merge_in_segments(chunks: DataFrame, segment_ms: int) -> DataFrame:
    """Like `merge_series`, but with one row per time segment (`segment_no`), so row size is independent of recording length."""
    point = F.struct("offset_ms", "row_key", "position", "reading", "flag")
    segments = points(chunks).groupBy(
        *SERIES_KEYS,
        bucket_index(F.col("offset_ms"), segment_ms).cast("int").alias("segment_no"),
    )
    return segments.agg(F.sort_array(F.collect_list(point)).alias("points")).select(
        *SERIES_KEYS, "segment_no", *_unzip_points()
    )


def build_valid_curves(chunks: DataFrame) -> DataFrame:
    """Return one row per series with its valid points as `offsets` and `readings`, sorted by offset, then value."""
    zipped = with_columns_computed_once(_concat_chunks(chunks), points=_zip_points())
    merged = zipped.withColumn("points", F.sort_array(F.filter("points", is_good)))
    return merged.select(*SERIES_KEYS, "chunks", *_unzip_points()).drop("flags")


def _zip_points(*tie_breakers: Column) -> Column:
    """Zip the three parallel arrays into an array of structs that sort by offset, then by any `tie_breakers`."""
    offsets, *other_arrays = (
        F.col(name).alias(field_name) for name, field_name in POINT_LISTS.items()
    )
    return F.arrays_zip(offsets, *tie_breakers, *other_arrays)


def _unzip_points() -> list[Column]:
    return [
        F.col("points")[field_name].alias(name)
        for name, field_name in POINT_LISTS.items()
    ]


def _concat_chunks(chunks: DataFrame) -> DataFrame:
    """Align each chunk's arrays to equal length, concatenate them per series in row key order, and count the `chunks`."""
    aligned = (
        with_decoded_arrays(chunks)
        .withColumn("points", point_list())
        .select("row_key", *SERIES_KEYS, *_unzip_points())
    )
    sorted_chunks = F.sort_array(F.collect_list(F.struct("row_key", *POINT_LISTS)))
    per_series = aligned.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("chunks"), sorted_chunks.alias("parts")
    )
    return per_series.select(
        *SERIES_KEYS,
        "chunks",
        *(F.flatten(f"parts.{name}").alias(name) for name in POINT_LISTS),
    )
