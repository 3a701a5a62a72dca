"""As-of joins and range joins between events and the series of the same operation.

Events are never joined directly to points. Distinct event times become probe rows, which are sorted together with the
samples in a short time bucket of one series and pick up running aggregates. The cost therefore scales with events plus
points, regardless of skew across operations. Points far from any event are dropped or aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import named_struct, bucket_index, union_all
from saltwing.operators.ordering import RunningAggregate, with_running_aggregates
from saltwing.operators.runs import BLOCK_MS, QUIET_SLOT_MS
from saltwing.operators.series import good_points
from saltwing.schema import OPERATION_KEYS, SERIES_KEYS
from saltwing.sources.key_sets import KeyBloomFilter
from saltwing.sources.workspace import checkpoint_to_shared_dir

_EVENT_TIME_KEYS = [*OPERATION_KEYS, "offset_ms"]
_STATISTICS = {"points": F.sum, "total": F.sum, "low": F.min, "high": F.max}


class Span(NamedTuple):
    """A time interval relative to an event, inclusive at both ends."""

    from_ms: int
    to_ms: int

    @property
    def length_ms(self) -> int:
        return self.to_ms - self.from_ms + 1

    def bounds(self) -> tuple[Column, Column]:
        """Return the span's start and end offsets for an event at `offset_ms`."""
        return F.col("offset_ms") + self.from_ms, F.col("offset_ms") + self.to_ms


def asof_join_points(events: DataFrame, chunks: DataFrame) -> DataFrame:
    """Join each event to the latest good point at or before it, returning one row per series `id` of its operation.

    `last` holds the point as struct(offset_ms, reading), or null if there is none. The highest reading breaks ties.
    """
    events = checkpoint_to_shared_dir(events)
    slot = bucket_index(F.col("offset_ms"), QUIET_SLOT_MS).alias("slot")
    points = good_points(
        KeyBloomFilter(events.select(*OPERATION_KEYS)).narrow(chunks)
    ).select("*", slot)
    points = KeyBloomFilter(events.select(*OPERATION_KEYS, slot)).mark(points, "probed")
    # In a slot with no events, only the last point can be an as-of match.
    grouped_points = points.groupBy(
        *SERIES_KEYS, "slot", F.when(F.col("probed"), F.col("offset_ms"))
    )
    samples = grouped_points.agg(
        F.max(F.struct("offset_ms", "reading")).alias("last")
    ).select(*SERIES_KEYS, "last.*")
    ordering_columns = {
        "block": bucket_index(F.col("offset_ms"), BLOCK_MS),
        "is_probe": F.col("reading").isNull(),
    }
    timeline = checkpoint_to_shared_dir(
        union_all([_get_event_times_per_series(events, chunks), samples]).withColumns(
            ordering_columns
        )
    )
    sample = F.when(~F.col("is_probe"), F.struct("offset_ms", "reading"))
    forward_filled = with_running_aggregates(
        timeline,
        SERIES_KEYS,
        ["offset_ms", "is_probe"],
        last=RunningAggregate("max", sample),
    )
    return events.join(
        forward_filled.where("is_probe").select(*_EVENT_TIME_KEYS, "id", "last"),
        _EVENT_TIME_KEYS,
    )


def join_span_statistics(
    events: DataFrame, chunks: DataFrame, spans: Mapping[str, Span]
) -> DataFrame:
    """Return a struct(points, mean, low, high) per span for each event and series `id` with a good point in any span.

    Span lengths may differ by at most one millisecond. Time is bucketed into slots of that length, so each span covers
    the tail of one slot and the head of the next, and can be computed from two running aggregates.
    """
    lengths = [span.length_ms for span in spans.values()]
    if min(lengths) < 1 or max(lengths) > min(lengths) + 1:
        raise ValueError(
            "spans must not be empty, and their lengths may differ by one millisecond at most"
        )
    events = checkpoint_to_shared_dir(events)
    slot_ms = min(lengths)
    points = good_points(chunks).withColumn(
        "slot", bucket_index(F.col("offset_ms"), slot_ms)
    )
    samples = (
        KeyBloomFilter(
            _get_span_boundary_slots(events, spans, slot_ms).select(
                *OPERATION_KEYS, "slot"
            )
        )
        .narrow(points)
        .groupBy(*SERIES_KEYS, "slot", F.col("offset_ms").cast("long").alias("at_ms"))
        .agg(
            F.count("*").alias("points"),
            F.sum("reading").alias("total"),
            F.min("reading").alias("low"),
            F.max("reading").alias("high"),
        )
    )
    probes = _get_span_boundary_slots(
        _get_event_times_per_series(events, chunks), spans, slot_ms
    ).where("slot IS NOT NULL")
    # Lead with a hash because Spark sorts fastest when the first key is numeric and distinguishes most groups.
    slot_window = Window.partitionBy(
        F.xxhash64(*SERIES_KEYS, "slot"), *SERIES_KEYS, "slot"
    )
    head_window = slot_window.orderBy("at_ms")
    tail_window = slot_window.orderBy(F.desc("at_ms"))
    running_stats = {
        name: F.when(F.col("is_head"), aggregate(name).over(head_window)).otherwise(
            aggregate(name).over(tail_window)
        )
        for name, aggregate in _STATISTICS.items()
    }
    partial_stats = (
        union_all([samples, probes])
        .withColumns(running_stats)
        .where("span IS NOT NULL AND points > 0")
    )
    return events.join(
        partial_stats.groupBy(*_EVENT_TIME_KEYS, "id").agg(
            *map(_merge_partial_statistics, spans)
        ),
        _EVENT_TIME_KEYS,
    )


def _get_event_times_per_series(events: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return one row per distinct event time and series of the same operation."""
    return (
        events.select(*_EVENT_TIME_KEYS)
        .distinct()
        .join(chunks.select(*SERIES_KEYS).distinct(), OPERATION_KEYS)
    )


def _get_span_boundary_slots(
    event_times: DataFrame, spans: Mapping[str, Span], slot_ms: int
) -> DataFrame:
    """Return a start (tail) and an end (head) slot per event time and span. The end slot is null if they are equal."""
    boundaries = []
    for name, span in spans.items():
        start, end = span.bounds()
        boundaries.append(
            named_struct(
                span=F.lit(name),
                is_head=F.lit(False),
                at_ms=start,
                slot=bucket_index(start, slot_ms),
            )
        )
        next_slot = F.nullif(bucket_index(end, slot_ms), bucket_index(start, slot_ms))
        boundaries.append(
            named_struct(
                span=F.lit(name), is_head=F.lit(True), at_ms=end, slot=next_slot
            )
        )
    return event_times.select("*", F.inline(F.array(*boundaries)))


def _merge_partial_statistics(span: str) -> Column:
    span_stats = {
        name: aggregate(F.when(F.col("span") == span, F.col(name)))
        for name, aggregate in _STATISTICS.items()
    }
    return named_struct(
        points=F.coalesce(span_stats["points"], F.lit(0)),
        mean=span_stats["total"] / span_stats["points"],
        low=span_stats["low"],
        high=span_stats["high"],
    ).alias(span)
