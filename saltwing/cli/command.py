"""Helpers for defining CLI commands and their shared arguments."""

from __future__ import annotations

import re
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from saltwing.operators.cells import Field
from saltwing.operators.documents import event_mapping, read_mapping
from saltwing.session import tune_session
from saltwing.sources.tables import Table
from saltwing.sources.warehouse import Warehouse

Handler = Callable[[SparkSession, Namespace], DataFrame | None]
Argument = tuple[str, dict[str, Any]]


def define_argument(name: str, description: str, **kwargs: Any) -> Argument:
    return name, {"help": description, **kwargs}


TABLE_ARG = define_argument("table", "table name, as namespace:table")
WAREHOUSE_ARG = define_argument(
    "--warehouse", "folder that holds the tables", required=True
)
FLEET_ARG = define_argument("fleet", "fleet that the files belong to")
COLLECTION_ARG = define_argument("collection", "name of the search collection")
MAPPING_ARG = define_argument(
    "--mapping", "JSON file with the field mapping (default: the 14 event fields)"
)
OUTPUT_ARGS = (
    define_argument(
        "--output", "write the whole result to this new folder instead of showing it"
    ),
    define_argument(
        "--format",
        "of the output (default: %(default)s)",
        choices=["parquet", "json", "csv"],
        default="parquet",
    ),
    define_argument(
        "--rows", "how many rows to show (default: %(default)s)", type=int, default=50
    ),
)


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that takes its name from its handler and its help text from the handler's docstring."""

    handler: Handler
    arguments: tuple[Argument, ...]
    needs_spark: bool

    def add_to(self, subparsers: Any) -> None:
        summary = self.handler.__doc__
        parser = subparsers.add_parser(
            self.handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        for name, kwargs in self.arguments:
            parser.add_argument(name, **kwargs)
        parser.set_defaults(command=self)


def command(
    *arguments: Argument, needs_spark: bool = True
) -> Callable[[Handler], Command]:
    return lambda handler: Command(handler, arguments, needs_spark)


def key_bytes(text: str) -> bytes:
    r"""Encode text as UTF-8, converting \xNN escapes to raw bytes."""
    return re.sub(
        rb"\\x([0-9A-Fa-f]{2})", lambda match: bytes([int(match[1], 16)]), text.encode()
    )


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def resolve_table(
    spark: SparkSession, options: Namespace, arg_name: str = "table"
) -> Table:
    """Return the table specified by the CLI argument `arg_name`."""
    return Warehouse(spark, options.warehouse).table(getattr(options, arg_name))


def resolve_table_for_full_scan(spark: SparkSession, options: Namespace) -> Table:
    """Return the requested table after tuning the session for a full scan."""
    table = resolve_table(spark, options)
    tune_for_tables(spark, table)
    return table


def tune_for_tables(spark: SparkSession, *tables: Table) -> None:
    snapshots = [table.newest() for table in tables]
    tune_session(
        spark,
        *(
            snapshot.location(segment)
            for snapshot in snapshots
            for segment in snapshot.segments
        ),
    )


def resolve_mapping(options: Namespace, table: Table) -> list[Field]:
    return (
        read_mapping(table.spark, options.mapping)
        if options.mapping
        else event_mapping(table.layout.family)
    )
