"""Jobs that count, scan and look up stored rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from saltwing.functions.columns import key_hex
from saltwing.layout import STANDARD_LAYOUT
from saltwing.operators import counts, lookups
from saltwing.operators.cells import event_field
from saltwing.operators.scans import (
    Scan,
    scan_cells,
    scan_rows,
    scan_table,
    count_rows_and_cells,
)
from saltwing.operators.series import point_count
from saltwing.schema import TORQUE
from saltwing.sources.exports import (
    STORE_NAMESPACE,
    open_store,
    ordinary_tables,
    read_export,
    open_store_table,
)
from saltwing.sources.workspace import checkpoint_to_shared_dir

log = logging.getLogger(__name__)


def count_rows_cells(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the distinct row keys and cells in each table of the store.

    Older cell versions are excluded; empty values are included.
    """
    return counts.count_tables(open_store(spark, dataset).tables(STORE_NAMESPACE))


def count_printable_keys(spark: SparkSession, dataset: str) -> DataFrame:
    """Compute store counts by the first byte of the row key, for printable characters only.

    This explains the results of tools that count by prefix: they see text keys, but miss binary keys with a salt
    below 256.
    """
    return counts.count_printable_prefixes(
        open_store(spark, dataset).tables(STORE_NAMESPACE)
    )


def catalog_table_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count rows and cells (non-null values) in the dataset's non-telemetry tables via the Spark catalog."""
    with ordinary_tables(spark, dataset) as database:
        return counts.count_catalog_tables(spark, database)


def scan_range_regex(
    spark: SparkSession,
    dataset: str,
    namespace: str = STORE_NAMESPACE,
    table: str = "legacy_store",
    start: bytes = b"06",
    stop: bytes = b"08",
    pattern: str = "312",
) -> DataFrame:
    """Return the LDS text of rows in a key range whose key matches a regex, and log the scan totals.

    The range prunes files; the pattern only filters the rows that are read. `stop` is exclusive.
    """
    source_table = open_store(spark, dataset, table).table(f"{namespace}:{table}")
    rows = checkpoint_to_shared_dir(
        scan_rows(source_table, Scan(start, stop, pattern), [event_field("ldsdata")])
    )
    log.info(
        "scan of %s:%s found %d rows with %d cells",
        namespace,
        table,
        *count_rows_and_cells(rows).first(),
    )
    return rows.select(key_hex(), "ldsdata", "cells")


def scan_salt_range_totals(
    spark: SparkSession,
    dataset: str,
    start_region: int = 6,
    stop_region: int = 8,
    pattern: str = "312",
) -> DataFrame:
    """Return scanned and matched totals for a regex scan over a region range of the event and series tables.

    `start_region` is inclusive and `stop_region` is exclusive.
    """
    tables = open_store(spark, dataset, "event_store", "param_store").tables(
        STORE_NAMESPACE
    )
    start, stop = map(STANDARD_LAYOUT.start_key, (start_region, stop_region))
    return counts.count_scan(tables, Scan(start, stop, pattern))


def scan_key_prefix(
    spark: SparkSession, dataset: str, prefix: bytes = b"04"
) -> DataFrame:
    """Return the latest cells of every row in the text-keyed table whose key starts with a prefix."""
    cells = scan_cells(
        open_store_table(spark, dataset, "legacy_store"), Scan.of_prefix(prefix)
    )
    return cells.select(key_hex(), "family", "qualifier", "written_at", "cell_value")


def scan_key_suffix(
    spark: SparkSession, dataset: str, pattern: str = rf"\|{TORQUE}\|0\z"
) -> DataFrame:
    """Find series rows by key suffix, by default the torque chunks at the start of an operation.

    Keys begin with the salt, so this requires a full table scan.
    """
    rows = scan_table(
        open_store_table(spark, dataset, "param_store"), Scan(pattern=pattern)
    )
    return rows.select(
        key_hex(), "written_at", "rdf", "param_id", point_count().alias("points")
    )


def get_rows_by_key(spark: SparkSession, dataset: str) -> DataFrame:
    """Serve all 'get' requests in a single pass over the event table instead of one read per request.

    Returns one row per request, with `found` set to false if there is no exact key match.
    """
    fields = [event_field(name) for name in ("eventname", "ts", "ldsdata")]
    requests = read_export(spark, dataset, "key_requests")
    cells = read_export(spark, dataset, "event_store")
    return lookups.get_rows(requests, cells, fields)


def scan_requested_ranges(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the result size and the first and last matching key for each 'prefix' and 'range' request.

    A full-table request costs no more than a single-key request. An empty or null bound is treated as unbounded.
    """
    return lookups.scan_ranges(
        read_export(spark, dataset, "key_requests"),
        read_export(spark, dataset, "event_store"),
    )


def named_table_reads(spark: SparkSession, dataset: str) -> DataFrame:
    """Serve all key and aircraft requests from the event table, and log the row and cell counts.

    Each request returns all matching rows in key order, or a single row with position 0 if nothing matches.
    """
    requests = (
        read_export(spark, dataset, name)
        for name in ("key_requests", "aircraft_requests")
    )
    store = open_store(spark, dataset, "event_store")
    result = lookups.serve_reads(
        store, STORE_NAMESPACE, "event_store", *requests, shown=["ldsdata"]
    )
    log.info("served %d rows with %d cells", result.row_count, result.cell_count)
    return result.answers


def region_read_load(spark: SparkSession, dataset: str) -> DataFrame:
    """Count key requests per region, since reads can be skewed even when rows are evenly distributed."""
    return lookups.count_requests_by_region(read_export(spark, dataset, "key_requests"))


def aircraft_event_history(spark: SparkSession, dataset: str) -> DataFrame:
    """List the events for each requested aircraft and time window, latest operation first.

    Each request scans a key range under the aircraft's salt, so like any lookup it misses incorrectly salted rows. The
    window filters on the operation's start time, and its upper bound is exclusive.
    """
    requests = read_export(spark, dataset, "aircraft_requests")
    return lookups.get_aircraft_events(
        requests, read_export(spark, dataset, "event_store")
    )


def aircraft_series_fetch(spark: SparkSession, dataset: str) -> DataFrame:
    """Return plottable curves (valid points in time order) for each requested aircraft and time window.

    Chunks are looked up the same way as events in `aircraft_event_history`.
    """
    requests = read_export(spark, dataset, "aircraft_requests")
    return lookups.get_aircraft_curves(
        requests, read_export(spark, dataset, "param_store")
    )
