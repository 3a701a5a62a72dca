"""Streaming dashboard tables built from the landing files.

Files can arrive arbitrarily late, so no watermarks are used. Each dashboard uses only min, max and distinct-count
aggregations, so its result does not depend on arrival order or duplicate delivery.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltwing.functions.columns import bucket_index, union_all
from saltwing.functions.text import integer
from saltwing.operators.lines import accepted, judge_event_lines, judge_series_lines
from saltwing.schema import AIRCRAFT_KEYS, HOUR_MS, OPERATION_KEYS
from saltwing.sources.key_sets import KeyBloomFilter, KeySet
from saltwing.sources.kinds import RowKind
from saltwing.sources.snapshots import WriteStep
from saltwing.sources.tables import Table
from saltwing.sources.workspace import checkpoint_to_shared_dir
from saltwing.streaming.runner import StreamConfig

HOURLY_COUNTS = RowKind(
    "hourly counts",
    "fleet string, hour_ms bigint, events bigint, exceedances bigint",
    keys=["fleet", "hour_ms"],
)

# `loaded_at` and `line` are stored so that lines from later batches can be compared with the current status row.
AIRCRAFT_STATUS = RowKind(
    "aircraft status",
    "fleet string, sn string, optime_ms bigint, ts_ms bigint, eid string, eventname string, "
    "operation_events bigint, last_loaded_at timestamp, loaded_at timestamp, line string",
    keys=AIRCRAFT_KEYS,
)

LATEST_OPERATION_EVENTS = RowKind(
    "events of the newest operations",
    "fleet string, sn string, optime_ms bigint, logical_key string, outdated boolean",
    keys=[*OPERATION_KEYS, "logical_key"],
    live="outdated IS NULL",
)

OPERATION_ARRIVALS = RowKind(
    "operation arrivals",
    "fleet string, sn string, optime_ms bigint, events_at timestamp, series_at timestamp, status string, "
    "complete_at timestamp",
    keys=OPERATION_KEYS,
)

# Aircraft status columns, in the sort order used to select the latest line.
_STATUS_COLUMNS = ["optime_ms", "ts_ms", "loaded_at", "line", "eid", "eventname"]


def follow_hourly_exceedances(
    event_lines: DataFrame, dashboard: Table, config: StreamConfig
) -> StreamingQuery:
    """Count distinct events, and those that any line flags as exceedances, per fleet and event-time hour."""
    exceedance_flags = F.when(
        integer(F.col("exceedance")) > 0, F.lit([False, True])
    ).otherwise(F.lit([False]))
    flagged_events = accepted(judge_event_lines(event_lines)).select(
        "fleet",
        (bucket_index(F.col("ts_ms"), HOUR_MS) * HOUR_MS).alias("hour_ms"),
        "row_key",
        F.explode(exceedance_flags).alias("as_exceedance"),
    )
    counts = (
        _deduplicate_stream(flagged_events)
        .groupBy("fleet", "hour_ms")
        .agg(
            F.count_if(~F.col("as_exceedance")).alias("events"),
            F.count_if("as_exceedance").alias("exceedances"),
        )
    )
    return config.into_table(counts, dashboard, HOURLY_COUNTS)


def follow_aircraft_status(
    event_lines: DataFrame, dashboard: Table, config: StreamConfig
) -> StreamingQuery:
    """Track each aircraft's latest operation, with its event count and last event.

    A companion table stores the event keys of each aircraft's latest operation. A batch writes only for the aircraft
    it contains: it upserts their new keys and tombstones the outdated ones, which compaction later removes.
    """
    event_keys_table = dashboard.ensure(kind=AIRCRAFT_STATUS).companion(
        "newest_events", LATEST_OPERATION_EVENTS
    )

    def write_batch(batch: DataFrame, step: WriteStep) -> None:
        lines = accepted(judge_event_lines(batch))
        status = checkpoint_to_shared_dir(
            _get_latest_status(dashboard.read(), lines).where("has_news")
        )
        latest_ops = KeySet(status.select(*OPERATION_KEYS))
        aircraft_filter = KeyBloomFilter(status.select(*AIRCRAFT_KEYS))
        incoming_keys = latest_ops.select(
            latest_ops.narrow(lines.select(*LATEST_OPERATION_EVENTS.keys)).distinct()
        )
        existing_keys = (
            event_keys_table.newest()
            .sifted(aircraft_filter.narrow)
            .read()
            .join(status, AIRCRAFT_KEYS, "left_semi")
        )
        tombstones = latest_ops.exclude(existing_keys).withColumn(
            "outdated", F.lit(True)
        )
        event_keys_table.upsert(
            union_all([incoming_keys, tombstones]), LATEST_OPERATION_EVENTS, step
        )
        events = event_keys_table.newest().sifted(latest_ops.narrow).read()
        counts = events.groupBy(*OPERATION_KEYS).agg(
            F.count("*").alias("operation_events")
        )
        dashboard.upsert(status.join(counts, OPERATION_KEYS), AIRCRAFT_STATUS, step)

    return config.each_batch(event_lines, write_batch)


def stream_operation_arrivals(
    event_lines: DataFrame,
    series_lines: DataFrame,
    dashboard: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Track when each operation's first event and series lines arrived, and derive its completion time.

    A union and aggregation replace a stream-stream join, so state holds two timestamps per operation, not its lines.
    """
    events_at = F.col("events_at")
    series_at = F.col("series_at")
    streams = {
        "events_at": judge_event_lines(event_lines),
        "series_at": judge_series_lines(series_lines),
    }
    arrivals = union_all(
        accepted(validated).select(*OPERATION_KEYS, F.col("loaded_at").alias(name))
        for name, validated in streams.items()
    )
    first_arrivals = arrivals.groupBy(*OPERATION_KEYS).agg(
        *(F.min(name).alias(name) for name in streams)
    )
    status = (
        F.when(series_at.isNull(), "events_only")
        .when(events_at.isNull(), "series_only")
        .otherwise("complete")
    )
    complete_at = F.when(status == "complete", F.greatest(events_at, series_at))
    return config.into_table(
        first_arrivals.withColumns({"status": status, "complete_at": complete_at}),
        dashboard,
        OPERATION_ARRIVALS,
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Remove duplicate rows from a stream.

    Streaming `dropDuplicates` shuffles every row, sending all duplicates of a row to the same task. To limit that
    skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates()


def _get_latest_status(current_status: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each aircraft's latest status across both inputs. `has_news` flags the aircraft present in `lines`."""
    updates = lines.withColumns(
        {"last_loaded_at": F.col("loaded_at"), "has_news": F.lit(True)}
    )
    candidates = union_all(
        [
            current_status,
            updates.select(
                *AIRCRAFT_KEYS, *_STATUS_COLUMNS, "last_loaded_at", "has_news"
            ),
        ]
    )
    latest = candidates.groupBy(*AIRCRAFT_KEYS).agg(
        F.max(F.struct(*_STATUS_COLUMNS)).alias("status"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.bool_or("has_news").alias("has_news"),
    )
    return latest.select(*AIRCRAFT_KEYS, "status.*", "last_loaded_at", "has_news")
