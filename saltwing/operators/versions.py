"""Operators on cell version history, which compaction discards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.operators.cells import CELL_KEY
from saltwing.operators.ordering import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import CELLS
from saltwing.sources.tables import Table


def compact_with_version_counts(table: Table) -> Table:
    """Compact a cell table, recording each cell's distinct version count in `versions`."""
    snapshot = table.newest().taking(CELLS)
    if snapshot.is_mixed:
        raise ValueError(
            f"the table at {table.path} also holds whole rows, whose versions are not counted by cell"
        )
    latest_version = F.max(
        F.struct(
            *map(F.expr, CELLS.precedence), "segment_no", "cell_value", "origin", "seq"
        )
    ).alias("best")
    compacted = (
        snapshot.versions()
        .groupBy(*CELL_KEY)
        .agg(latest_version, F.count_distinct("written_at").alias("versions"))
    )
    return table.switch_to(
        compacted.select(*CELL_KEY, "best.*", "versions").where(CELLS.live),
        CELLS,
        base=snapshot,
    )


def find_value_changes(cells: DataFrame) -> DataFrame:
    """Return each cell version whose value differs from the previous version, with the old and new values."""
    has_changes = F.min("cell_value") != F.max("cell_value")
    changed_keys = KeySet(
        cells.groupBy(*CELL_KEY)
        .agg(has_changes.alias("varies"))
        .where("varies")
        .select(*CELL_KEY)
    )
    versions = changed_keys.select(
        changed_keys.narrow(cells)
        .select(*CELL_KEY, "written_at", "cell_value")
        .distinct()
    )
    previous = RunningAggregate("max", F.struct("written_at", "cell_value"))
    with_previous = with_running_aggregates(
        with_range_blocks(versions, [*CELL_KEY, "written_at"]),
        CELL_KEY,
        ["written_at"],
        previous=previous,
    )
    old_value = F.col("previous.cell_value")
    new_value = F.col("cell_value")
    return with_previous.where(old_value != new_value).select(
        key_hex(),
        "family",
        "qualifier",
        "written_at",
        old_value.alias("old_value"),
        new_value.alias("new_value"),
    )
