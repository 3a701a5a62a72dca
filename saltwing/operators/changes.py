"""Change feed for the event table: puts, cell deletes and row deletes, applied in `seq` order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import union_all
from saltwing.functions.text import utc_day
from saltwing.operators.cells import CELL_KEY
from saltwing.operators.ordering import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import CELLS
from saltwing.sources.tables import Table
from saltwing.sources.workspace import checkpoint_to_shared_dir


def has_effect() -> Column:
    """Return whether a change has a known `change_kind` and all the fields that kind requires."""
    kind = F.col("change_kind")
    has_cell_key = F.col("family").isNotNull() & F.col("qualifier").isNotNull()
    is_valid_put = (kind == "put") & has_cell_key & F.col("cell_value").isNotNull()
    return (
        is_valid_put | ((kind == "delete_cell") & has_cell_key) | (kind == "delete_row")
    )


def normalize_changes(changes: DataFrame) -> DataFrame:
    """Drop invalid changes and project the rest to a common schema.

    Deletes have a null `cell_value`. Row deletes also have a null `family` and `qualifier`.
    """
    kind = F.col("change_kind")
    return changes.where(has_effect()).select(
        "row_key",
        *(
            F.when(kind != "delete_row", F.col(name)).alias(name)
            for name in ("family", "qualifier")
        ),
        F.when(kind == "put", F.col("cell_value")).alias("cell_value"),
        "seq",
        "changed_at",
    )


def apply_changes(changes: DataFrame, table: Table) -> Table:
    """Atomically upsert a batch of changes into an event table, writing only the changed cells.

    Each cell takes its latest change, unless its row was deleted afterwards. Cells store that `seq` and deletes are
    kept as tombstones until compaction, so batches can be replayed or applied out of order.
    """
    feed = normalize_changes(changes).withColumnRenamed("changed_at", "written_at")
    stored_versions = (
        table.newest()
        .taking(CELLS)
        .narrowed_to(KeySet(feed.select("row_key")))
        .versions()
    )
    history = union_all(
        [feed, stored_versions.select(*feed.columns, F.col("seq").alias("applied_seq"))]
    )
    cells = history.groupBy(*CELL_KEY).agg(
        F.max("seq").alias("cell_seq"),
        F.max_by("cell_value", "seq").alias("last_value"),
        F.max("applied_seq").alias("applied_seq"),
        # Feed timestamps do not determine order: a change is never versioned earlier than the value it replaces.
        F.max("written_at").alias("written_at"),
    )
    cells = checkpoint_to_shared_dir(cells)
    row_deletions = cells.where("family IS NULL").selectExpr(
        "row_key",
        "cell_seq AS deleted_seq",
        "cell_seq IS DISTINCT FROM applied_seq AS is_fresh",
    )
    # An already applied row delete still supersedes earlier changes, but does not affect cells loaded since.
    seq = F.when(
        F.col("cell_seq").isNotNull() | F.col("is_fresh"),
        F.greatest("cell_seq", "deleted_seq"),
    )
    changed_cells = cells.join(row_deletions, "row_key", "left").where(
        ~seq.eqNullSafe(F.col("applied_seq"))
    )
    value = F.when(seq == F.col("cell_seq"), F.col("last_value"))
    return table.upsert(
        changed_cells.withColumns(
            {"cell_value": value, "seq": seq, "origin": F.lit("feed")}
        ),
        CELLS,
    )


def audit_change_feed(changes: DataFrame) -> DataFrame:
    """Count changes, duplicate deliveries and sequence numbers skipped before those changes, per UTC day."""
    seq = F.col("seq")
    day = utc_day(F.unix_millis("changed_at")).alias("day")
    deduplicated = changes.groupBy(seq, day, has_effect().alias("has_effect")).agg(
        F.count("*").alias("copies")
    )
    with_previous_seq = with_running_aggregates(
        with_range_blocks(deduplicated, ["seq"]),
        [],
        ["seq"],
        previous=RunningAggregate("max", seq),
    )
    return with_previous_seq.groupBy("day").agg(
        F.count("*").alias("changes"),
        F.sum(F.col("copies") - 1).alias("repeats"),
        F.count_if(~F.col("has_effect")).alias("without_effect"),
        F.sum(F.coalesce(seq - F.col("previous") - 1, F.lit(0))).alias("missing"),
        F.min(seq).alias("first_seq"),
        F.max(seq).alias("last_seq"),
    )
