"""Commands for running streaming queries over landing directories."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from saltwing.cli.command import (
    COLLECTION_ARG,
    MAPPING_ARG,
    TABLE_ARG,
    WAREHOUSE_ARG,
    define_argument,
    resolve_mapping,
    command,
    resolve_table,
)
from saltwing.sources.landing import stream_changes, stream_lines, stream_text_lines
from saltwing.sources.warehouse import Warehouse
from saltwing.streaming import boards, index, loads
from saltwing.streaming.runner import StreamConfig

LANDING_ARG = define_argument("landing", "folder in which files land")
TEXT_FLEET_ARG = define_argument(
    "--fleet",
    "the files are text files of this fleet (default: Parquet files of lines)",
)
STREAM_ARGS = (
    define_argument(
        "--progress",
        "shared folder in which the stream saves its progress",
        required=True,
    ),
    define_argument(
        "--every",
        "keep running and look for files this often, e.g. '1 minute' (default: catch up and stop)",
    ),
    WAREHOUSE_ARG,
)


@command(LANDING_ARG, TABLE_ARG, TEXT_FLEET_ARG, *STREAM_ARGS)
def follow_events(spark: SparkSession, options: Namespace) -> None:
    """Load event files as they arrive."""
    loads.follow_events(
        _lines(spark, options),
        resolve_table(spark, options),
        _build_stream_config(options),
    ).awaitTermination()


@command(
    LANDING_ARG, TABLE_ARG, COLLECTION_ARG, MAPPING_ARG, TEXT_FLEET_ARG, *STREAM_ARGS
)
def follow_and_index(spark: SparkSession, options: Namespace) -> None:
    """Load event files as they arrive, and keep a search collection in sync with the table."""
    table = resolve_table(spark, options).ensure()
    collection = resolve_table(spark, options, "collection")
    mapping = resolve_mapping(options, table)
    index.stream_load_and_index(
        _lines(spark, options),
        table,
        mapping,
        collection,
        _build_stream_config(options),
    ).awaitTermination()


@command(
    LANDING_ARG,
    TABLE_ARG,
    define_argument("merged", "table of merged series"),
    TEXT_FLEET_ARG,
    *STREAM_ARGS,
)
def follow_series(spark: SparkSession, options: Namespace) -> None:
    """Load series files as they arrive, and keep the merged series up to date."""
    table = resolve_table(spark, options)
    merged_table = resolve_table(spark, options, "merged")
    loads.follow_series(
        _lines(spark, options), table, merged_table, _build_stream_config(options)
    ).awaitTermination()


@command(
    LANDING_ARG,
    TABLE_ARG,
    COLLECTION_ARG,
    MAPPING_ARG,
    define_argument(
        "--facets",
        "keep counts by these fields in the table <collection>_facets",
        nargs="+",
    ),
    *STREAM_ARGS,
)
def follow_changes(spark: SparkSession, options: Namespace) -> None:
    """Keep a search collection up to date from a table's change feed."""
    table = resolve_table(spark, options)
    collection = resolve_table(spark, options, "collection")
    counts_table = Warehouse(spark, options.warehouse).table(
        f"{options.collection}_facets"
    )
    facets = index.Facets(counts_table, options.facets) if options.facets else None
    changes_df = stream_changes(spark, options.landing)
    mapping = resolve_mapping(options, table)
    index.follow_changes(
        changes_df, table, mapping, collection, _build_stream_config(options), facets
    ).awaitTermination()


@command(LANDING_ARG, TABLE_ARG, TEXT_FLEET_ARG, *STREAM_ARGS)
def follow_exceedances(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of hourly event and exceedance counts per fleet."""
    target_table = resolve_table(spark, options)
    boards.follow_hourly_exceedances(
        _lines(spark, options), target_table, _build_stream_config(options)
    ).awaitTermination()


@command(LANDING_ARG, TABLE_ARG, TEXT_FLEET_ARG, *STREAM_ARGS)
def follow_status(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of each aircraft's latest operation and event."""
    boards.follow_aircraft_status(
        _lines(spark, options),
        resolve_table(spark, options),
        _build_stream_config(options),
    ).awaitTermination()


@command(
    LANDING_ARG,
    define_argument("series_landing", "folder in which series files land"),
    TABLE_ARG,
    TEXT_FLEET_ARG,
    *STREAM_ARGS,
)
def follow_operations(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table that tracks when both event and series files have arrived for each operation."""
    events_df = _lines(spark, options)
    series_df = _lines(spark, options, "series_landing")
    boards.stream_operation_arrivals(
        events_df,
        series_df,
        resolve_table(spark, options),
        _build_stream_config(options),
    ).awaitTermination()


def _lines(
    spark: SparkSession, options: Namespace, arg_name: str = "landing"
) -> DataFrame:
    landing_dir = getattr(options, arg_name)
    return (
        stream_text_lines(spark, landing_dir, options.fleet)
        if options.fleet
        else stream_lines(spark, landing_dir)
    )


def _build_stream_config(options: Namespace) -> StreamConfig:
    return StreamConfig(options.progress, options.every)


COMMANDS = [
    follow_events,
    follow_and_index,
    follow_series,
    follow_changes,
    follow_exceedances,
    follow_status,
    follow_operations,
]
