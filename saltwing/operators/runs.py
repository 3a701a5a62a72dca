"""Find maximal runs of consecutive samples in the same state (gaps and islands), used for outages, episodes and bursts."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import bucket_index
from saltwing.operators.series import points
from saltwing.schema import SERIES_KEYS

# About 17 minutes. A block has at most this many samples, and 32-bit offsets span at most 4096 blocks.
BLOCK_MS = 1 << 20

# About four minutes. 32-bit offsets span at most 16,384 slots, which bounds the size of each series' slot array.
QUIET_SLOT_MS = 1 << 18

Aggregate = Callable[[str], Column]


def downsample_points(
    chunks: DataFrame,
    is_included: Column,
    needs_full_resolution: Column,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate the points matching `is_included` into samples for `find_runs`.

    Time slots with a point matching `needs_full_resolution` keep one sample per offset. Other slots are reduced to a
    single sample to limit shuffle size. Series with no such point are dropped.
    """
    offset = F.col("offset_ms")
    slot = bucket_index(offset, QUIET_SLOT_MS).cast("short")
    full_resolution_slots = (
        points(chunks)
        .where(is_included & needs_full_resolution)
        .groupBy(*SERIES_KEYS)
        .agg(F.collect_set(slot).alias("lively_slots"))
    )
    return (
        points(chunks.join(full_resolution_slots, SERIES_KEYS))
        .where(is_included)
        .groupBy(
            *SERIES_KEYS,
            slot.alias("slot"),
            F.when(F.array_contains("lively_slots", slot), offset).alias("exact_ms"),
        )
        .agg(
            F.min(offset).alias("from_ms"),
            F.max(offset).alias("to_ms"),
            F.lit(1).alias("samples"),
            *aggregates,
        )
    )


def find_runs(
    samples: DataFrame,
    group_cols: Sequence[str],
    max_gap_ms: int | None = None,
    measures: Mapping[str, Aggregate] | None = None,
    block_ms: int = BLOCK_MS,
) -> DataFrame:
    """Merge each group's consecutive samples into runs when they share a `state` and are at most `max_gap_ms` apart.

    A sample spans `from_ms` to `to_ms` and must not overlap others in its group. A run has the same columns, plus
    `next_ms` (the start of the next sample, or null for the last run) and each column in `measures`, aggregated by its
    function. These functions must give the same result when applied to partial results, as sum, min and max do.

    Runs are first found within time blocks. Only the first and last run of a block can cross its boundaries, so
    only those are shuffled to a single task per group.
    """
    measures = measures or {}
    null_next_ms = F.lit(None).cast(samples.schema["from_ms"].dataType)
    blocked_samples = samples.withColumns(
        {"block": bucket_index(F.col("from_ms"), block_ms), "next_ms": null_next_ms}
    )
    block_runs = _merge_adjacent_runs(
        blocked_samples, [*group_cols, "block"], max_gap_ms, measures
    )
    is_interior_run = (F.col("run_no") > 1) & F.col("next_ms").isNotNull()
    regrouped_runs = block_runs.withColumn(
        "block", F.when(is_interior_run, F.col("block"))
    )
    return _merge_adjacent_runs(
        regrouped_runs, [*group_cols, "block"], max_gap_ms, measures
    ).drop("block", "run_no")


def _merge_adjacent_runs(
    intervals: DataFrame,
    partition_cols: Sequence[str],
    max_gap_ms: int | None,
    measures: Mapping[str, Aggregate],
) -> DataFrame:
    """Merge consecutive intervals. One with `next_ms` set was already compared with its successor and ends its run."""
    time_window = Window.partitionBy(*partition_cols).orderBy("from_ms")
    continues_run = (F.lag("state").over(time_window) == F.col("state")) & F.lag(
        "next_ms"
    ).over(time_window).isNull()
    if max_gap_ms is not None:
        continues_run &= (
            F.col("from_ms").cast("long") - F.lag("to_ms").over(time_window)
            <= max_gap_ms
        )
    flagged_intervals = intervals.withColumns(
        {
            "starts": F.when(continues_run, 0).otherwise(1),
            "next_ms": F.coalesce("next_ms", F.lead("from_ms").over(time_window)),
        }
    )
    cumulative_window = time_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        flagged_intervals.withColumn("run_no", F.sum("starts").over(cumulative_window))
        .groupBy(*partition_cols, "run_no", "state")
        .agg(
            F.min("from_ms").alias("from_ms"),
            F.max("to_ms").alias("to_ms"),
            F.max_by("next_ms", "from_ms").alias("next_ms"),
            *(aggregate(name).alias(name) for name, aggregate in measures.items()),
        )
    )
