"""Rainflow counting of signal load cycles for fatigue analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import bucket_index, with_columns_computed_once
from saltwing.functions.rainflow import rainflow
from saltwing.operators.runs import BLOCK_MS
from saltwing.operators.series import good_points
from saltwing.schema import AIRCRAFT_KEYS, SERIES_KEYS


def count_cycles(
    chunks: DataFrame, band_width: float, max_band: int, block_ms: int = BLOCK_MS
) -> DataFrame:
    """Count rainflow cycles per aircraft, signal and range `band`. Larger ranges are clamped to `max_band`.

    Each series uses the maximum valid reading at each offset. Cycles can span gaps but not operations. They are first
    counted within time blocks, which parallelises long recordings across tasks. Only each block's residual turning
    points are merged into one row per series; the residue left after that merge gives the half cycles.
    """
    band = F.least(F.floor(F.col("range") / band_width), F.lit(max_band)).cast("int")
    band = F.when(F.col("range").isNotNull(), band).alias("band")
    blocks = (
        good_points(chunks)
        .groupBy(
            *SERIES_KEYS, bucket_index(F.col("offset_ms"), block_ms).alias("block")
        )
        .agg(
            F.sort_array(F.collect_set(F.struct("offset_ms", "reading"))).alias(
                "points"
            )
        )
    )
    samples = F.filter(
        "points",
        lambda point, i: ~point.offset_ms.eqNullSafe(F.get("points", i + 1).offset_ms),
    )
    # Each block emits an extra row with a null range to carry its residue through the same shuffle.
    block_cycles = (
        with_columns_computed_once(blocks, flow=rainflow(samples["reading"]))
        .withColumn(
            "range", F.explode(F.array_append("flow.full", F.lit(None).cast("double")))
        )
        .groupBy(*SERIES_KEYS, band)
        .agg(
            F.count("range").alias("full"),
            F.max("range").alias("range"),
            F.collect_list(
                F.when(F.col("range").isNull(), F.struct("block", "flow.residue"))
            ).alias("open"),
        )
    )
    merged = with_columns_computed_once(
        block_cycles, flow=rainflow(F.flatten(F.sort_array("open")["residue"]))
    )
    return (
        merged.select(*SERIES_KEYS, F.inline(_build_cycle_counts()))
        .where("range IS NOT NULL")
        .groupBy(*AIRCRAFT_KEYS, "id", band)
        .agg(
            F.sum("full").alias("full_cycles"),
            F.sum("half").alias("half_cycles"),
            F.count_distinct("optime_ms").alias("operations"),
            F.max("range").alias("max_range"),
        )
    )


def _build_cycle_counts() -> Column:
    """Build an array of (full, half, range) structs for within-block cycles, cross-block cycles and half cycles."""
    return F.expr(
        """concat(
            array(struct(full, 0L AS half, range)),
            transform(flow.full, size -> struct(1L AS full, 0L AS half, size AS range)),
            transform(flow.residue, (turn, n) ->
                struct(0L AS full, 1L AS half, abs(turn - get(flow.residue, n + 1)) AS range)))"""
    )
