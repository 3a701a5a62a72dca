"""Route lines from multiple fleets to the table in each fleet's namespace."""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.functions.keys import with_row_key
from saltwing.operators.lines import ACCEPTED, LOAD_KEYS, LineFormat, has_verdict
from saltwing.operators.loading import load_lines, build_quarantine_rows
from saltwing.sources.kinds import REJECTED_LINES
from saltwing.sources.tables import Table
from saltwing.sources.warehouse import Warehouse
from saltwing.sources.workspace import saved_by

NO_TABLE = "no_table"

# Route ID for lines without a target table. Table route IDs start at 1.
_NO_ROUTE = 0

# Number of tables loaded concurrently, so that small fleets do not leave the cluster idle.
CONCURRENT_LOADS = 4

ROW_SIZE_SCHEMA = "key_hex string, region int, family string, loaded_at timestamp, rdf string, cell_bytes bigint"


def get_unrouted_quarantine(warehouse: Warehouse, line_format: LineFormat) -> Table:
    """Get or create the quarantine table for lines whose fleet has no table."""
    return Table(
        warehouse.spark, f"{warehouse.root}/unrouted/{line_format.name}"
    ).ensure(kind=REJECTED_LINES)


def load_fleets(
    lines: DataFrame, line_format: LineFormat, warehouse: Warehouse
) -> Mapping[str, Table]:
    """Load each line into the table `<fleet>:event` or `<fleet>:param`, and return those tables by name.

    Each table has its own layout (salts, regions and column family) and quarantine. Lines are read and validated once,
    then staged by target table, so each load reads only its own fleet's data. Each table is committed independently
    once its write succeeds, and the whole call is safe to retry after a failure.
    """
    suffix = f":{line_format.name}"
    quarantine = get_unrouted_quarantine(warehouse, line_format)
    tables = {
        name: table
        for name, table in warehouse.tables().items()
        if name.endswith(suffix)
    }
    fleets = [name.removesuffix(suffix) for name in tables]
    # Routed lines are already validated and only need the salt, which depends on the target table.
    routed_format = replace(line_format, judge=with_row_key, costly=False)

    # Partition by `is_accepted` too, so that scans for a table's rejected lines skip the accepted files.
    with saved_by(
        _assign_routes(lines, line_format, fleets), "route", "is_accepted"
    ) as routed_lines:
        quarantine.upsert(
            build_quarantine_rows(routed_lines.where(F.col("route") == _NO_ROUTE)),
            REJECTED_LINES,
        )

        def load_route(route_id: int, table: Table) -> None:
            load_lines(
                routed_lines.where(F.col("route") == route_id), routed_format, table
            )

        with ThreadPoolExecutor(CONCURRENT_LOADS) as pool:
            routes = enumerate(tables.values(), start=1)
            for future in [
                pool.submit(
                    inheritable_thread_target(warehouse.spark)(load_route), *route
                )
                for route in routes
            ]:
                future.result()
    return tables


def compute_row_sizes(table: Table) -> DataFrame:
    """Compute the total size in bytes of each loaded row's cell values. The result follows `ROW_SIZE_SCHEMA`."""
    snapshot = table.newest()
    return snapshot.read().select(
        key_hex(),
        "region",
        F.lit(snapshot.layout.family).alias("family"),
        F.col(snapshot.kind.precedence[0]).alias("loaded_at"),
        "rdf",
        sum(map(F.octet_length, snapshot.kind.qualifiers), F.lit(0).cast("long")).alias(
            "cell_bytes"
        ),
    )


def _assign_routes(
    lines: DataFrame, line_format: LineFormat, fleets: list[str]
) -> DataFrame:
    """Validate lines and set `route` to the fleet's 1-based index in `fleets`. Lines without a table are not parsed."""
    is_unrouted = ~F.col("fleet").isin(fleets)
    route_id = F.array_position(
        F.lit(fleets).cast("array<string>"), F.col("fleet").cast("string")
    )
    validated_lines = line_format.judge(
        lines.withColumns(
            {"text": F.col("line"), "line": F.when(~is_unrouted, F.col("line"))}
        )
    )
    return validated_lines.select(
        "file_path",
        *LOAD_KEYS,
        F.col("text").alias("line"),
        "sn",
        "logical_key",
        *line_format.parsed,
        "payload",
        F.when(is_unrouted, NO_TABLE).otherwise(F.col("verdict")).alias("verdict"),
        F.when(is_unrouted, _NO_ROUTE).otherwise(route_id).alias("route"),
    ).withColumn("is_accepted", has_verdict(ACCEPTED))
