"""Correlate events with sensor series on their shared operation keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex, union_all
from saltwing.operators.events import (
    EXCEEDANCE,
    graded_events,
    is_exceedance,
    extract_events,
)
from saltwing.operators.ordering import aggregate_ranges
from saltwing.operators.series_stats import summarise_series
from saltwing.operators.time_joins import Span, asof_join_points, join_span_statistics
from saltwing.schema import MINUTE_MS, OPERATION_KEYS, SERIES_KEYS


def summarise_operations(cells: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count events, series and points per operation, and report whether it has events, series or both."""
    events = extract_events(cells, EXCEEDANCE).select(
        *OPERATION_KEYS, "eid", "exceedance", "offset_ms"
    )
    series = summarise_series(chunks).selectExpr(
        *SERIES_KEYS, "points", "good_points", "last_offset_ms AS offset_ms"
    )
    coverage = (
        F.when(F.count("id") == 0, "events_only")
        .when(F.count("eid") == 0, "series_only")
        .otherwise("both")
    )
    return (
        union_all([events, series])
        .groupBy(*OPERATION_KEYS)
        .agg(
            F.count("eid").alias("events"),
            F.count_if(is_exceedance()).alias("exceedances"),
            F.count("id").alias("signals"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("points", "good_points")
            ),
            F.max("offset_ms").alias("last_offset_ms"),
            coverage.alias("coverage"),
        )
    )


def summarise_signals_around_events(
    cells: DataFrame, chunks: DataFrame, margin_ms: int = 30_000
) -> DataFrame:
    """Summarise each signal's good points within `margin_ms` of each event: count, min, max and before/after means."""
    spans = {"before": Span(-margin_ms, -1), "after": Span(0, margin_ms)}
    return join_span_statistics(extract_events(cells), chunks, spans).select(
        key_hex(),
        "id",
        (F.col("before.points") + F.col("after.points")).alias("points"),
        F.least("before.low", "after.low").alias("min_reading"),
        F.greatest("before.high", "after.high").alias("max_reading"),
        F.col("before.mean").alias("mean_before"),
        F.col("after.mean").alias("mean_after"),
    )


def get_signals_at_exceedances(cells: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return the latest good reading at or before each exceedance, and its age, for every series in the operation."""
    joined = asof_join_points(graded_events(cells).where(is_exceedance()), chunks)
    age_ms = F.col("offset_ms") - F.col("last.offset_ms")
    return joined.select(
        key_hex(), "id", "exceedance", "last.reading", age_ms.alias("age_ms")
    )


def filter_unreported_episodes(
    episodes: DataFrame, cells: DataFrame, margin_ms: int = MINUTE_MS
) -> DataFrame:
    """Keep episodes whose operation has no exceedance in `[from_ms - margin_ms, to_ms + margin_ms]`."""

    def build_time_key(offset_column: str, shift_ms: int = 0) -> Column:
        return F.struct(
            *OPERATION_KEYS,
            (F.col(offset_column).cast("long") + shift_ms).alias("at_ms"),
        )

    exceedances = (
        graded_events(cells)
        .where(is_exceedance())
        .groupBy(build_time_key("offset_ms").alias("key"))
        .count()
    )
    ranges = episodes.withColumns(
        {
            "low": build_time_key("from_ms", -margin_ms),
            "high": build_time_key("to_ms", margin_ms + 1),
        }
    )
    return (
        aggregate_ranges(exceedances, ranges, weight="count")
        .where("total = 0")
        .select(*episodes.columns)
    )
