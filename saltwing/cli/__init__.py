"""Command-line interface. See `python -m saltwing --help`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from saltwing.cli import jobs, loads, reads, streams, tables
from saltwing.session import get_session

COMMANDS = [
    *tables.COMMANDS,
    *loads.COMMANDS,
    *reads.COMMANDS,
    *streams.COMMANDS,
    *jobs.COMMANDS,
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="saltwing", description="Load, scan, index and analyse aircraft telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 0 only on complete success."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("saltwing").setLevel(logging.INFO)
    try:
        result = options.command.handler(
            get_session() if options.command.needs_spark else None, options
        )
    except (ValueError, OSError, AnalysisException) as error:
        print(f"saltwing: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame) and options.output:
        result.write.save(options.output, options.format, header=True)
    elif isinstance(result, DataFrame):
        result.show(options.rows, truncate=False)
    return 0
