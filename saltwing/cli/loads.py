"""Commands for loading and indexing export files."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from saltwing.cli.command import (
    COLLECTION_ARG,
    FLEET_ARG,
    MAPPING_ARG,
    OUTPUT_ARGS,
    TABLE_ARG,
    WAREHOUSE_ARG,
    define_argument,
    resolve_mapping,
    command,
    resolve_table,
    utc_time,
    resolve_table_for_full_scan,
)
from saltwing.operators import documents, routing, withdrawal
from saltwing.operators.backlog import BacklogPublisher
from saltwing.operators.lines import EVENT_LINES, SERIES_LINES, LineFormat
from saltwing.operators.load_reports import count_rejects_by_file
from saltwing.operators.loading import load_files, quarantine
from saltwing.schema import LINE_SCHEMA
from saltwing.session import tune_session
from saltwing.sources.landing import read_text_lines
from saltwing.sources.warehouse import Warehouse

LINE_FORMATS = {
    line_format.name: line_format for line_format in (EVENT_LINES, SERIES_LINES)
}

INPUT_ARG = define_argument("input", "folder of tab-separated text files")
LOADED_AT_ARG = define_argument(
    "--loaded-at",
    "version of the load, an ISO time in UTC (default: now)",
    type=utc_time,
)
LOAD_ARGS = (
    INPUT_ARG,
    define_argument(
        "staging",
        "folder on the warehouse's file system where output is written before it is published",
    ),
    TABLE_ARG,
    define_argument("family", "the table's column family"),
    FLEET_ARG,
    define_argument("salts", "the table's number of salts", type=int),
    LOADED_AT_ARG,
    define_argument(
        "--strict", "publish nothing if any line is malformed", action="store_true"
    ),
    WAREHOUSE_ARG,
)


@command(*LOAD_ARGS)
def load_events(spark: SparkSession, options: Namespace) -> None:
    """Load event files with 14 fields into a table."""
    _load(spark, options, EVENT_LINES)


@command(*LOAD_ARGS)
def load_series(spark: SparkSession, options: Namespace) -> None:
    """Load sensor series files with 9 fields into a table, decoding their payloads."""
    _load(spark, options, SERIES_LINES)


@command(
    define_argument(
        "lines", "Parquet archive of event lines with their file, fleet and load time"
    ),
    TABLE_ARG,
    define_argument(
        "--loads-per-wave",
        "how many loads to publish together (default: all)",
        type=int,
    ),
    WAREHOUSE_ARG,
    *OUTPUT_ARGS,
)
def load_backlog(spark: SparkSession, options: Namespace) -> DataFrame:
    """Backfill archived event loads that are missing from a table, and report on all loads."""
    tune_session(spark, options.lines)
    publisher = BacklogPublisher(resolve_table(spark, options))
    publisher.work_off(
        spark.read.schema(LINE_SCHEMA).parquet(options.lines), options.loads_per_wave
    )
    return publisher.account().orderBy("loaded_at", "fleet")


@command(
    define_argument("kind", "kind of the lines", choices=list(LINE_FORMATS)),
    define_argument(
        "lines", "Parquet archive of lines with their file, fleet and load time"
    ),
    WAREHOUSE_ARG,
)
def load_fleets(spark: SparkSession, options: Namespace) -> None:
    """Load lines for all fleets, routing each to its <fleet>:event or <fleet>:param table."""
    tune_session(spark, options.lines)
    lines_df = spark.read.schema(LINE_SCHEMA).parquet(options.lines)
    routing.load_fleets(
        lines_df, LINE_FORMATS[options.kind], Warehouse(spark, options.warehouse)
    )


@command(INPUT_ARG, TABLE_ARG, FLEET_ARG, LOADED_AT_ARG, WAREHOUSE_ARG)
def load_withdrawably(spark: SparkSession, options: Namespace) -> None:
    """Load event files with support for per-file rollback until the table is compacted."""
    tune_session(spark, options.input)
    lines_df = read_text_lines(spark, options.input, options.fleet, options.loaded_at)
    withdrawal.load_withdrawably(lines_df, resolve_table(spark, options))


@command(
    TABLE_ARG,
    define_argument(
        "files", "paths of the files, as `rejects` and `show` give them", nargs="+"
    ),
    WAREHOUSE_ARG,
)
def withdraw(spark: SparkSession, options: Namespace) -> None:
    """Roll back files loaded into an event table, restoring the versions they replaced."""
    files_df = spark.createDataFrame(
        [(path,) for path in options.files], "file_path string"
    )
    print(
        f"{withdrawal.roll_back_files(resolve_table_for_full_scan(spark, options), files_df).count} rows concerned"
    )


@command(TABLE_ARG, WAREHOUSE_ARG, *OUTPUT_ARGS)
def rejects(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count a table's quarantined lines by file and reject reason."""
    return count_rejects_by_file(
        quarantine(resolve_table(spark, options)).read()
    ).orderBy("file_path", "reason")


@command(
    TABLE_ARG,
    COLLECTION_ARG,
    MAPPING_ARG,
    define_argument(
        "--update",
        "index only what was published since the last time",
        action="store_true",
    ),
    WAREHOUSE_ARG,
)
def index(spark: SparkSession, options: Namespace) -> None:
    """Rebuild and publish a search collection from a full table, or update it incrementally."""
    table = resolve_table_for_full_scan(spark, options)
    index_table = (
        documents.update_collection if options.update else documents.rebuild_collection
    )
    index_table(
        table,
        resolve_mapping(options, table),
        resolve_table(spark, options, "collection"),
    )


@command(INPUT_ARG, TABLE_ARG, FLEET_ARG, COLLECTION_ARG, LOADED_AT_ARG, WAREHOUSE_ARG)
def load_and_index(spark: SparkSession, options: Namespace) -> None:
    """Create the event table if needed, load event files, and publish their search documents."""
    tune_session(spark, options.input)
    lines_df = read_text_lines(spark, options.input, options.fleet, options.loaded_at)
    documents.load_and_index(
        lines_df,
        resolve_table(spark, options),
        resolve_table(spark, options, "collection"),
    )


def _load(spark: SparkSession, options: Namespace, line_format: LineFormat) -> None:
    tune_session(spark, options.input)
    load_files(
        line_format,
        options.input,
        options.staging,
        resolve_table(spark, options),
        options.family,
        options.fleet,
        options.salts,
        options.loaded_at,
        options.strict,
    )


COMMANDS = [
    load_events,
    load_series,
    load_backlog,
    load_fleets,
    load_withdrawably,
    withdraw,
    rejects,
    index,
    load_and_index,
]
