"""Commands for counting, scanning and searching tables."""

from __future__ import annotations

import re
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.cli.command import (
    COLLECTION_ARG,
    OUTPUT_ARGS,
    TABLE_ARG,
    WAREHOUSE_ARG,
    define_argument,
    command,
    key_bytes,
    resolve_table,
    tune_for_tables,
)
from saltwing.functions.columns import key_hex
from saltwing.functions.keys import readable_key
from saltwing.operators.cells import Field
from saltwing.operators.counts import count_printable_prefixes, count_tables
from saltwing.operators.lookups import serve_reads
from saltwing.operators.scans import Scan, scan_rows, scan_table, count_rows_and_cells
from saltwing.operators.search import (
    RELEVANCE_WEIGHTS,
    get_first_page,
    rank_by_relevance,
    rank_facets,
)
from saltwing.schema import AIRCRAFT_REQUEST_SCHEMA, EVENT_FIELDS, KEY_REQUEST_SCHEMA
from saltwing.sources.warehouse import Warehouse
from saltwing.sources.workspace import checkpoint_to_shared_dir


def cell_field(text: str) -> Field:
    family, qualifier = text.split(":", 1)
    return Field(re.sub(r"\W", "_", text), qualifier, family=family)


@command(
    define_argument("--namespace", "count only this namespace"),
    define_argument(
        "--printable", "count per printable first key byte", action="store_true"
    ),
    WAREHOUSE_ARG,
    *OUTPUT_ARGS,
)
def count(spark: SparkSession, options: Namespace) -> DataFrame:
    """Count the rows and cells of every table listed in the warehouse."""
    tables = Warehouse(spark, options.warehouse).tables(options.namespace)
    tune_for_tables(spark, *tables.values())
    return (count_printable_prefixes if options.printable else count_tables)(tables)


@command(
    define_argument("namespace", "namespace of the table"),
    define_argument("table", "name of the table within it"),
    define_argument(
        "--start",
        r"first key, as text with \xNN for any byte",
        type=key_bytes,
        default=b"",
    ),
    define_argument(
        "--stop", "key before which the scan ends", type=key_bytes, default=b""
    ),
    define_argument(
        "--prefix", "scan the keys that begin so, instead of a range", type=key_bytes
    ),
    define_argument(
        "--key", "read exactly this key, instead of a range", type=key_bytes
    ),
    define_argument("--pattern", "regular expression that must occur in the key"),
    define_argument(
        "--cells",
        "cells to return, each as family:qualifier",
        type=cell_field,
        nargs="+",
        default=[],
    ),
    WAREHOUSE_ARG,
    *OUTPUT_ARGS,
)
def scan(spark: SparkSession, options: Namespace) -> DataFrame:
    """Scan a table by key range, prefix or exact key with an optional regex filter, and print row and cell counts."""
    if (
        sum(
            [
                bool(options.start or options.stop),
                options.prefix is not None,
                options.key is not None,
            ]
        )
        > 1
    ):
        raise ValueError("give a range, a prefix or a key, not several")
    if options.key is not None:
        scan_spec = Scan.of_key(options.key, options.pattern)
    elif options.prefix is not None:
        scan_spec = Scan.of_prefix(options.prefix, options.pattern)
    else:
        scan_spec = Scan(options.start, options.stop, options.pattern)
    table = Warehouse(spark, options.warehouse).table(
        f"{options.namespace}:{options.table}"
    )
    rows_df = checkpoint_to_shared_dir(scan_rows(table, scan_spec, options.cells))
    totals = count_rows_and_cells(rows_df).first()
    print(f"{totals.row_count} rows, {totals.cell_count} cells")
    return _sort_by_row_key(rows_df)


@command(
    define_argument("namespace", "namespace of the table"),
    define_argument("table", "name of the table within it"),
    define_argument("--keys", "Parquet files of get, prefix and range requests"),
    define_argument(
        "--aircraft", "Parquet files of requests for an aircraft and a time window"
    ),
    define_argument(
        "--fields",
        "event fields to return",
        choices=EVENT_FIELDS,
        nargs="+",
        default=[],
    ),
    WAREHOUSE_ARG,
    *OUTPUT_ARGS,
)
def read_batch(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a batch of read requests against a table in one pass, and print row and cell counts."""
    request_dfs = (
        (
            spark.read.schema(schema).parquet(path)
            if path
            else spark.createDataFrame([], schema)
        )
        for path, schema in (
            (options.keys, KEY_REQUEST_SCHEMA),
            (options.aircraft, AIRCRAFT_REQUEST_SCHEMA),
        )
    )
    warehouse = Warehouse(spark, options.warehouse)
    result = serve_reads(
        warehouse, options.namespace, options.table, *request_dfs, options.fields
    )
    print(f"{result.row_count} rows, {result.cell_count} cells")
    return result.answers


@command(TABLE_ARG, WAREHOUSE_ARG, *OUTPUT_ARGS)
def show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read the current rows of any table."""
    return resolve_table(spark, options).read()


@command(
    TABLE_ARG,
    define_argument("fleet", "fleet of the aircraft"),
    define_argument("sn", "serial number"),
    WAREHOUSE_ARG,
    *OUTPUT_ARGS,
)
def aircraft(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read an aircraft's rows with a single-region scan, latest operation first."""
    table = resolve_table(spark, options)
    return _sort_by_row_key(
        scan_table(table, Scan.of_aircraft(table, options.fleet, options.sn))
    )


@command(
    COLLECTION_ARG,
    define_argument(
        "--where", "SQL condition on the documents' fields", default="true"
    ),
    define_argument("--text", "rank the hits by relevance to these words"),
    define_argument(
        "--facets", "count the hits by these fields instead of listing them", nargs="+"
    ),
    WAREHOUSE_ARG,
    *OUTPUT_ARGS,
)
def search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Search a collection, and return the first page of hits or their facet counts."""
    if options.text and options.facets:
        raise ValueError("give a text to rank by or facets to count by, not both")
    hits_df = (
        resolve_table(spark, options, "collection")
        .read()
        .drop("region", "deleted")
        .where(options.where)
    )
    if options.facets:
        return rank_facets(hits_df, options.facets).orderBy("field", "position")
    if options.text:
        return rank_by_relevance(
            hits_df,
            options.text,
            RELEVANCE_WEIGHTS,
            list(RELEVANCE_WEIGHTS),
            options.rows,
        )
    return get_first_page(
        hits_df.select(key_hex("id"), "*").drop("row_key"), [F.asc("id")], options.rows
    )


def _sort_by_row_key(df: DataFrame) -> DataFrame:
    display_key = readable_key(F.col("row_key")).alias("key")
    return df.orderBy("row_key").select(display_key, "*", key_hex()).drop("row_key")


COMMANDS = [count, scan, read_batch, show, aircraft, search]
