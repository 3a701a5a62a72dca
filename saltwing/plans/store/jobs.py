"""Jobs that maintain the stored tables and validate their row keys."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex, union_with_label
from saltwing.layout import DEFAULT_REGION_BYTES, Layout
from saltwing.operators import key_health
from saltwing.operators.archiving import archive_operations, row_inventory
from saltwing.operators.cells import wide_event_rows
from saltwing.operators.changes import apply_changes, audit_change_feed
from saltwing.operators.contents import lookup_rows_by_key
from saltwing.operators.documents import EVENT_MAPPING, rebuild_collection
from saltwing.operators.lookups import number_rows
from saltwing.operators.rekeying import migrate_text_keys, resalt
from saltwing.operators.versions import compact_with_version_counts, find_value_changes
from saltwing.sources.exports import (
    STORE_NAMESPACE,
    open_store,
    read_export,
    open_store_table,
)
from saltwing.sources.kinds import WIDE_EVENTS
from saltwing.sources.warehouse import Warehouse

ARCHIVE_BEFORE = datetime(2025, 4, 1, tzinfo=timezone.utc)


def store_compaction(spark: SparkSession, dataset: str) -> DataFrame:
    """Compact the event table to the latest version of each cell, and report how many versions each had.

    New files are written alongside the old ones, which readers keep using until the commit.
    """
    table = compact_with_version_counts(open_store_table(spark, dataset, "event_store"))
    return table.read().select(
        key_hex(), "family", "qualifier", "written_at", "cell_value", "versions"
    )


def cell_corrections(spark: SparkSession, dataset: str) -> DataFrame:
    """List every reload or edit that changed a stored value, as an audit trail to keep before compacting."""
    return find_value_changes(read_export(spark, dataset, "event_store"))


def store_rows_from_cells(spark: SparkSession, dataset: str) -> DataFrame:
    """Pivot the event table into one row of 14 columns per key, which is far cheaper to analyse than cells.

    Each column holds the latest version of its cell. Unmapped cells are listed in `other_cells`.
    """
    rows = wide_event_rows(read_export(spark, dataset, "event_store"))
    table = (
        Warehouse.fresh(spark).table("wide_events").create().upsert(rows, WIDE_EVENTS)
    )
    return table.read().select(key_hex(), "*").drop("row_key", "region")


def store_apply_changes(spark: SparkSession, dataset: str) -> DataFrame:
    """Apply the entire change feed to the event table in a single commit, and return the resulting cells.

    `last_seq` is the sequence number of the change that wrote the value, or null if the feed did not modify the cell.
    """
    table = apply_changes(
        read_export(spark, dataset, "event_changes"),
        open_store_table(spark, dataset, "event_store"),
    )
    return table.read().select(
        key_hex(), "family", "qualifier", "cell_value", F.col("seq").alias("last_seq")
    )


def change_feed_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Check each day of the change feed for missing, duplicate and invalid changes before downstream use."""
    return audit_change_feed(read_export(spark, dataset, "event_changes"))


def store_resalt(
    spark: SparkSession, dataset: str, regions: int = 32, salts_per_region: int = 8
) -> DataFrame:
    """Copy the event table into a new table with a different salt layout, for when it needs more regions.

    Salts are recomputed, which co-locates an aircraft's rows if earlier loads salted them inconsistently. Rows whose
    key has no aircraft cannot be salted and are quarantined.
    """
    layout = Layout(regions, salts_per_region)
    table = resalt(
        read_export(spark, dataset, "event_store"),
        Warehouse.fresh(spark).table("event"),
        layout,
    )
    return table.read().select(
        key_hex(), "family", "qualifier", "region", "written_at", "cell_value"
    )


def legacy_key_migration(spark: SparkSession, dataset: str) -> DataFrame:
    """Merge the legacy text-keyed table into the event table, and return the cells of the affected rows.

    Migrated cells keep their timestamps and only overwrite strictly older cells, so the migration is idempotent.
    """
    table = open_store_table(spark, dataset, "event_store")
    target_keys = migrate_text_keys(read_export(spark, dataset, "legacy_store"), table)
    merged = lookup_rows_by_key(table, target_keys).fillna("store", "origin")
    return merged.select(
        key_hex(), "family", "qualifier", "written_at", "cell_value", "origin"
    )


def operation_archive(
    spark: SparkSession, dataset: str, before: datetime = ARCHIVE_BEFORE
) -> DataFrame:
    """Move operations that started before a cutoff into archive tables, and report each row's location.

    Their documents are removed from the search collection. Rows whose key has no operation stay in the live table.
    """
    store = open_store(spark, dataset, "event_store", "param_store")
    archives = Warehouse.fresh(spark)
    tables = {
        name: (table, archives.table(name))
        for name, table in store.tables(STORE_NAMESPACE).items()
    }
    collection = rebuild_collection(
        tables["event_store"][0], EVENT_MAPPING, store.table("event_documents")
    )
    archive_operations(tables.values(), collection, before)
    row_locations = {
        name: union_with_label(
            "place", {"live": row_inventory(live), "archive": row_inventory(archive)}
        )
        for name, (live, archive) in tables.items()
    }
    indexed_keys = collection.read().select("row_key", F.lit(True).alias("searchable"))
    row_locations["event_store"] = row_locations["event_store"].join(
        indexed_keys, "row_key", "left"
    )
    rows = union_with_label("table_name", row_locations).fillna(False, "searchable")
    return rows.select(
        "table_name", key_hex(), "place", "cells", "written_at", "searchable"
    )


def store_key_order(spark: SparkSession, dataset: str) -> DataFrame:
    """Assign each row and its first cell a sequence number in key order, so that exports can be paginated."""
    return number_rows(read_export(spark, dataset, "event_store"))


def row_key_parse(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse each distinct row key of the event and series tables into its salt and five components.

    For a series, the aircraft and operation are stored only in the key. Malformed keys are listed with null
    components.
    """
    return _union_binary_keyed_reports(spark, dataset, key_health.parse_keys)


def row_key_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Audit the row keys of the event table, since lookups rely on the key alone.

    The findings are 'malformed', 'wrong_salt', 'twin' (a duplicate event under another salt), 'cells_missing', and
    '*_differs' (the serial number, event id, start time or timestamp in a cell does not match the key).
    """
    return key_health.audit_event_keys(read_export(spark, dataset, "event_store"))


def region_balance(spark: SparkSession, dataset: str) -> DataFrame:
    """Count the keys in each region of the event and series tables, in total and for its largest aircraft.

    Salting cannot split an aircraft's rows, so more salts will not fix skew caused by a single aircraft.
    """
    return _union_binary_keyed_reports(spark, dataset, key_health.region_balance)


def region_sizes(
    spark: SparkSession, dataset: str, max_region_bytes: int = DEFAULT_REGION_BYTES
) -> DataFrame:
    """Measure the size of each region of the event table, to see which will exceed the layout's limit first."""
    layout = Layout(max_region_bytes=max_region_bytes)
    return key_health.compute_region_sizes(
        read_export(spark, dataset, "event_store"), layout
    )


def salt_layout_comparison(spark: SparkSession, dataset: str) -> DataFrame:
    """Evaluate each candidate layout against the stored event keys, to choose one before creating a table.

    `skew` is the largest region's key count divided by the mean per region, so 1 means perfectly balanced.
    """
    specs = read_export(spark, dataset, "table_specs")
    cells = read_export(spark, dataset, "event_store")
    return key_health.compare_layouts(specs, cells)


def _union_binary_keyed_reports(
    spark: SparkSession, dataset: str, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    reports = {
        name: report_fn(read_export(spark, dataset, name))
        for name in ("event_store", "param_store")
    }
    return union_with_label("table_name", reports)
