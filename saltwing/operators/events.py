"""Reports on stored events. An event is a row with a well-formed key, which encodes its identity and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import named_struct, bucket_index
from saltwing.functions.keys import filter_well_formed_keys
from saltwing.functions.text import utc_month
from saltwing.operators.cells import Field, event_field, pivot_cells
from saltwing.operators.ordering import (
    RunningAggregate,
    magnitude_block,
    with_running_aggregates,
)
from saltwing.operators.runs import find_runs
from saltwing.schema import AIRCRAFT_KEYS, MINUTE_MS, OPERATION_KEYS
from saltwing.sources.workspace import checkpoint_to_shared_dir

EXCEEDANCE = event_field("exceedance", "int")
DURATION = event_field("dur", "int")
PILOT_INITIATED = event_field("pilot", "boolean")


def extract_events(cells: DataFrame, *fields: Field) -> DataFrame:
    """Return each event's `row_key`, operation keys, `eid`, `offset_ms` and `fields` from the table's column family."""
    rows = (
        pivot_cells(cells, [field.within(cells) for field in fields])
        if fields
        else cells.select("row_key").distinct()
    )
    return filter_well_formed_keys(rows).withColumnsRenamed(
        {"id": "eid", "key_offset_ms": "offset_ms"}
    )


def graded_events(cells: DataFrame) -> DataFrame:
    """Return the events that have an exceedance cell. All other cells are filtered out at read time."""
    return extract_events(cells.where(EXCEEDANCE.within(cells).is_source()), EXCEEDANCE)


def is_exceedance() -> Column:
    """Return whether an event exceeded a limit. The event must have been read with the `EXCEEDANCE` field."""
    return F.col(EXCEEDANCE.name) > 0


def get_latest_operations(cells: DataFrame, limit: int = 3) -> DataFrame:
    """Return the latest `limit` operations per aircraft, with event counts and first and last event timestamps."""
    ts_ms = F.col("optime_ms") + F.col("offset_ms")
    operations = (
        extract_events(cells)
        .groupBy(*OPERATION_KEYS)
        .agg(
            F.count("*").alias("events"),
            F.min(ts_ms).alias("first_ts_ms"),
            F.max(ts_ms).alias("last_ts_ms"),
        )
    )
    # Spark applies the limit before the shuffle, so each task sends only its top rows even for a hot aircraft.
    recency = F.row_number().over(
        Window.partitionBy(*AIRCRAFT_KEYS).orderBy(F.desc("optime_ms"))
    )
    latest = operations.withColumn("recency", recency).where(F.col("recency") <= limit)
    return latest.select(
        *AIRCRAFT_KEYS, "recency", "optime_ms", "events", "first_ts_ms", "last_ts_ms"
    )


def exceedance_rates(cells: DataFrame) -> DataFrame:
    """Compute exceedances per operation for each aircraft and month, ranked within the fleet. Ties share a rank."""
    metric_columns = ["events", "exceedances", "pilot_initiated", "seconds"]
    operations = (
        extract_events(cells, EXCEEDANCE, DURATION, PILOT_INITIATED)
        .groupBy(*OPERATION_KEYS)
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_exceedance()).alias("exceedances"),
            F.count_if(is_exceedance() & F.col(PILOT_INITIATED.name)).alias(
                "pilot_initiated"
            ),
            F.coalesce(
                F.sum(F.when(is_exceedance(), F.col(DURATION.name))), F.lit(0)
            ).alias("seconds"),
        )
    )
    monthly_stats = checkpoint_to_shared_dir(
        operations.groupBy(
            *AIRCRAFT_KEYS, utc_month(F.col("optime_ms")).alias("op_month")
        )
        .agg(
            F.count("*").alias("operations"),
            *(F.sum(name).alias(name) for name in metric_columns),
        )
        .withColumn("rate", F.col("exceedances") / F.col("operations"))
    )
    partition_keys = ["fleet", "op_month"]
    rate_counts = (
        monthly_stats.groupBy(*partition_keys, "rate")
        .count()
        .withColumn("block", magnitude_block(F.col("rate")))
    )
    ranks = with_running_aggregates(
        rate_counts,
        partition_keys,
        ["rate"],
        higher=RunningAggregate("sum", F.col("count"), "after"),
    )
    fleet_rank = (F.col("higher") + 1).cast("int").alias("fleet_rank")
    return monthly_stats.join(ranks, [*partition_keys, "rate"]).select(
        *monthly_stats.columns, fleet_rank
    )


def event_bursts(cells: DataFrame, max_gap_ms: int = 30_000) -> DataFrame:
    """Find runs of two or more events in an operation, with at most `max_gap_ms` between consecutive events.

    All events in a time bucket of width `max_gap_ms` share a burst, so runs are detected over buckets, not events.
    """
    bucket_keys = [*OPERATION_KEYS, "slot"]
    event_type_stats = checkpoint_to_shared_dir(
        extract_events(cells, EXCEEDANCE)
        .withColumn("slot", bucket_index(F.col("offset_ms"), max_gap_ms))
        .groupBy(*bucket_keys, "eid")
        .agg(
            F.min(F.struct("offset_ms", "row_key")).alias("first"),
            F.max("offset_ms").alias("last_ms"),
            F.count("*").alias("events"),
            F.count_if(is_exceedance()).alias("exceedances"),
        )
    )
    bucket_stats = event_type_stats.groupBy(*bucket_keys).agg(
        F.min("first.offset_ms").alias("from_ms"),
        F.max("last_ms").alias("to_ms"),
        F.sum("events").alias("events"),
        F.sum("exceedances").alias("exceedances"),
        F.lit(True).alias("state"),
    )
    bursts = find_runs(
        bucket_stats,
        OPERATION_KEYS,
        max_gap_ms,
        {"events": F.sum, "exceedances": F.sum},
    ).where("events > 1")
    burst_buckets = F.sequence(
        bucket_index(F.col("from_ms"), max_gap_ms),
        bucket_index(F.col("to_ms"), max_gap_ms),
    )
    return (
        bursts.withColumn("slot", F.explode(burst_buckets))
        .join(event_type_stats.select(*bucket_keys, "eid", "first"), bucket_keys)
        .groupBy(*OPERATION_KEYS, "from_ms", "to_ms", "events", "exceedances")
        .agg(
            F.min_by("eid", "first").alias("first_eid"),
            F.count_distinct("eid").alias("distinct_eids"),
        )
        .select(
            *OPERATION_KEYS,
            "from_ms",
            "to_ms",
            "first_eid",
            "events",
            "distinct_eids",
            "exceedances",
        )
    )


def compute_precursor_rates(
    cells: DataFrame, lookback_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute the share of exceedances preceded by each event type within `lookback_ms`, per fleet and exceedance type.

    With time buckets of width `lookback_ms`, an event type precedes an exceedance if its first event in the same
    bucket is earlier, or its last event in the previous bucket is within the lookback. Each exceedance therefore
    joins to one row per event type rather than to individual events.
    """
    offset = F.col("offset_ms")
    bucketed_events = extract_events(cells, EXCEEDANCE).withColumn(
        "slot", bucket_index(offset, lookback_ms)
    )
    events = checkpoint_to_shared_dir(bucketed_events.drop("row_key"))
    current_and_next_buckets = F.array(
        named_struct(slot=F.col("slot"), own=offset, previous=F.lit(None).cast("long")),
        named_struct(
            slot=F.col("slot") + 1, own=F.lit(None).cast("long"), previous=offset
        ),
    )
    precursors = (
        events.select(
            *OPERATION_KEYS,
            F.col("eid").alias("precursor_eid"),
            F.inline(current_and_next_buckets),
        )
        .groupBy(*OPERATION_KEYS, "slot", "precursor_eid")
        .agg(F.min("own").alias("first_ms"), F.max("previous").alias("last_before_ms"))
    )
    exceedances = events.where(is_exceedance())
    preceded_counts = (
        exceedances.join(precursors, [*OPERATION_KEYS, "slot"])
        .where(
            (F.col("first_ms") < offset)
            | (F.col("last_before_ms") >= offset - lookback_ms)
        )
        .groupBy("fleet", "eid", "precursor_eid")
        .agg(F.count("*").alias("preceded"))
    )
    totals = exceedances.groupBy("fleet", "eid").agg(F.count("*").alias("exceedances"))
    return preceded_counts.join(totals, ["fleet", "eid"]).withColumn(
        "share", F.col("preceded") / F.col("exceedances")
    )
