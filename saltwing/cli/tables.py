"""Commands for creating and maintaining tables."""

from __future__ import annotations

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from saltwing.cli.command import (
    TABLE_ARG,
    WAREHOUSE_ARG,
    define_argument,
    command,
    resolve_table,
    utc_time,
    resolve_table_for_full_scan,
)
from saltwing.layout import DEFAULT_REGION_BYTES, Layout
from saltwing.operators import changes, rekeying
from saltwing.operators.archiving import archive_operations
from saltwing.operators.contents import cell_history, table_cells
from saltwing.schema import CHANGE_SCHEMA
from saltwing.sources.exports import attach_export
from saltwing.sources.kinds import SERIES_ROWS
from saltwing.sources.warehouse import Warehouse

SALTING_ARGS = define_argument(
    "regions", "number of regions", type=int
), define_argument("salts_per_region", "salts in each", type=int)
TARGET_ARG = define_argument("target", "table that receives the cells")


@command(
    TABLE_ARG,
    define_argument("family", "column family"),
    *SALTING_ARGS,
    define_argument(
        "region_bytes",
        "size a region may grow to",
        type=int,
        nargs="?",
        default=DEFAULT_REGION_BYTES,
    ),
    WAREHOUSE_ARG,
)
def create_table(spark: SparkSession, options: Namespace) -> None:
    """Create an empty salted table and print each region's start key."""
    layout = Layout(
        options.regions, options.salts_per_region, options.family, options.region_bytes
    )
    resolve_table(spark, options).create(layout)
    for region in range(layout.regions):
        print(f"region {region} starts at {layout.start_key(region).hex().upper()}")


@command(
    TABLE_ARG,
    define_argument("export", "Parquet export of cells or series rows"),
    WAREHOUSE_ARG,
)
def attach(spark: SparkSession, options: Namespace) -> None:
    """Register a key/value store export as a table without copying the data."""
    attach_export(Warehouse(spark, options.warehouse), options.table, options.export)


@command(
    TABLE_ARG,
    define_argument("export", "new folder, such as <dataset>/event_store.parquet"),
    WAREHOUSE_ARG,
)
def export(spark: SparkSession, options: Namespace) -> None:
    """Export an event table's current cells or a series table's rows to Parquet for use as job input."""
    table = resolve_table(spark, options)
    export_df = (
        table.read().drop("region", "optime_ms", "line")
        if table.kind == SERIES_ROWS
        else table_cells(table)
    )
    export_df.write.parquet(options.export)


@command(TABLE_ARG, WAREHOUSE_ARG)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a table with only its current rows, and print the directories it no longer references."""
    for unused_dir in (
        resolve_table_for_full_scan(spark, options).compact().unused_folders()
    ):
        print(unused_dir)


@command(
    TABLE_ARG,
    define_argument("changes", "Parquet files of the change feed"),
    WAREHOUSE_ARG,
)
def apply_changes(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of puts and deletes into an event table."""
    changes.apply_changes(
        spark.read.schema(CHANGE_SCHEMA).parquet(options.changes),
        resolve_table_for_full_scan(spark, options),
    )


@command(TABLE_ARG, TARGET_ARG, *SALTING_ARGS, WAREHOUSE_ARG)
def resalt(spark: SparkSession, options: Namespace) -> None:
    """Copy an event table to a new table with a different number of salt buckets and regions."""
    source = resolve_table_for_full_scan(spark, options)
    layout = replace(
        source.layout,
        regions=options.regions,
        salts_per_region=options.salts_per_region,
    )
    rekeying.resalt(
        cell_history(source), resolve_table(spark, options, "target"), layout
    )


@command(TABLE_ARG, TARGET_ARG, WAREHOUSE_ARG)
def migrate(spark: SparkSession, options: Namespace) -> None:
    """Upsert a text-keyed table into a binary-keyed event table without overwriting newer data."""
    rekeying.migrate_text_keys(
        cell_history(resolve_table_for_full_scan(spark, options)),
        resolve_table(spark, options, "target"),
    )


@command(
    TABLE_ARG,
    TARGET_ARG,
    define_argument(
        "before",
        "operations that start before this ISO time in UTC are moved",
        type=utc_time,
    ),
    define_argument(
        "--collection", "search collection from which their documents are deleted"
    ),
    WAREHOUSE_ARG,
)
def archive(spark: SparkSession, options: Namespace) -> None:
    """Move old operations from an event or series table to an archive table."""
    collection = (
        resolve_table(spark, options, "collection") if options.collection else None
    )
    table_pair = resolve_table_for_full_scan(spark, options), resolve_table(
        spark, options, "target"
    )
    archive_operations([table_pair], collection, options.before)


COMMANDS = [
    create_table,
    attach,
    export,
    compact,
    apply_changes,
    resalt,
    migrate,
    archive,
]
