"""Jobs that replay archived lines and change records through the streaming queries, with a restart partway through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltwing.functions.columns import key_hex
from saltwing.operators.documents import (
    DATE_FIELDS,
    EVENT_MAPPING,
    read_live_documents,
    mapped_fields,
    rebuild_collection,
)
from saltwing.sources.exports import open_store_table
from saltwing.sources.warehouse import Warehouse
from saltwing.streaming import boards
from saltwing.streaming.index import Facets, follow_changes, stream_load_and_index
from saltwing.streaming.loads import follow_events, follow_series
from saltwing.streaming.replay import Replay

LIVE_FACET_FIELDS = ("event_type", "event_func", "exceedence")


def event_stream_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the event lines through the streaming load and return the resulting table.

    The result matches a bulk load regardless of how the files are split across micro-batches. `lines` counts the
    lines received per key.
    """
    table = Warehouse.fresh(spark).table("event")
    Replay(spark, dataset, "event_lines").run(
        lambda lines, run: follow_events(lines, table, run)
    )
    return table.read().select(
        key_hex(),
        "region",
        "loaded_at",
        "eventname",
        "dur",
        "exceedance",
        "ldsdata",
        "lines",
    )


def param_stream_merge(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the series lines through the streaming load and return the merged series.

    Each micro-batch re-merges only the affected series.
    """
    table, merged = map(Warehouse.fresh(spark).table, ("param", "merged_series"))
    Replay(spark, dataset, "param_lines").run(
        lambda lines, run: follow_series(lines, table, merged, run)
    )
    return merged.read()


def index_continuous(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the change feed through the streaming indexer and return the final documents.

    The result matches a full rebuild after all changes, even with late or duplicate changes.
    """
    table = open_store_table(spark, dataset, "event_store")
    collection = Warehouse.fresh(spark).table("event_documents")
    replay = Replay(spark, dataset, "event_changes")
    replay.run(
        lambda changes, run: follow_changes(
            changes, table, EVENT_MAPPING, collection, run
        )
    )
    return read_live_documents(collection)


def index_follow_loads(spark: SparkSession, dataset: str) -> DataFrame:
    """Stream the event lines into the stored table, keep its collection in sync, and return the final documents.

    The documents include the two normalised date fields. The first run simulates a crash by ending with its rows
    published but not indexed. The second run indexes those rows, then each new micro-batch as it is published.
    """
    table = open_store_table(spark, dataset, "event_store")
    mapping = [*EVENT_MAPPING, *DATE_FIELDS]
    collection = rebuild_collection(
        table, mapping, Warehouse.fresh(spark).table("event_documents")
    )
    Replay(spark, dataset, "event_lines").run(
        start=lambda lines, run: follow_events(lines, table, run),
        resume=lambda lines, run: stream_load_and_index(
            lines, table, mapping, collection, run
        ),
    )
    return read_live_documents(collection)


def stream_index_facets(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the change feed through the streaming indexer and return its incrementally maintained facet counts.

    Each micro-batch decrements the counts for the changed documents' old values and increments them for the new ones.
    """
    replay = Replay(spark, dataset, "event_changes")
    warehouse = Warehouse.fresh(spark)
    table = open_store_table(spark, dataset, "event_store")
    collection = warehouse.table("event_documents")
    mapping = mapped_fields(*LIVE_FACET_FIELDS)
    facets = Facets(warehouse.table("facets"), LIVE_FACET_FIELDS)
    replay.run(
        lambda changes, run: follow_changes(
            changes, table, mapping, collection, run, facets
        )
    )
    return facets.table.read()


def stream_hourly_exceedances(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the event lines and count distinct events and exceedances per fleet and event-time hour.

    An event counts as an exceedance once any of its lines flags it as one.
    """
    replay = Replay(spark, dataset, "event_lines")
    hourly_table = Warehouse.fresh(spark).table("hourly_exceedances")
    replay.run(
        lambda lines, run: boards.follow_hourly_exceedances(lines, hourly_table, run)
    )
    return hourly_table.read()


def stream_aircraft_status(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the event lines and return the last known status of each aircraft.

    A late-arriving file for an older operation updates only `last_loaded_at`.
    """
    replay = Replay(spark, dataset, "event_lines")
    status_table = Warehouse.fresh(spark).table("aircraft_status")
    replay.run(
        lambda lines, run: boards.follow_aircraft_status(lines, status_table, run)
    )
    return status_table.read().drop("loaded_at", "line")


def stream_operation_match(spark: SparkSession, dataset: str) -> DataFrame:
    """Replay the event and series lines and report when each operation first had both events and series."""
    replay = Replay(spark, dataset, "event_lines", "param_lines")
    arrivals_table = Warehouse.fresh(spark).table("arrivals")
    replay.run(
        lambda events, series, run: boards.stream_operation_arrivals(
            events, series, arrivals_table, run
        )
    )
    return arrivals_table.read()
