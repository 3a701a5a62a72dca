"""Event loading with per-file rollback.

A table retains the versions that a publish supersedes, but a load deduplicates its input to one line per key. To
support rollback, a load records each row's source file and stores the highest-precedence line from every other file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex, named_struct, union_all
from saltwing.operators.cells import event_field, pivot_cells
from saltwing.operators.lines import accepted, judge_event_lines, with_event_fields
from saltwing.operators.loading import quarantine, build_quarantine_rows
from saltwing.schema import EVENT_FIELDS
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import EVENT_ROWS, REJECTED_LINES, RowKind
from saltwing.sources.snapshots import TablePart, Snapshot
from saltwing.sources.tables import Table
from saltwing.sources.workspace import cached, checkpoint_to_shared_dir

# The highest-precedence line per key and file, for keys that appear in multiple files of one load.
CANDIDATE_LINES = RowKind(
    "rival lines",
    "row_key binary, file_path string, loaded_at timestamp, line string, fleet string, optime_ms bigint, ts_ms bigint",
    keys=["row_key", "file_path"],
    precedence=["loaded_at", "line"],
)

# Line columns, in order of precedence for deduplication.
_LINE_COLUMNS = ["loaded_at", "line", "fleet", "optime_ms", "ts_ms", "file_path"]


def rival_lines(table: Table) -> Table:
    return table.companion("rival_lines", CANDIDATE_LINES)


def load_withdrawably(
    lines: DataFrame, table: Table, staging: str | None = None
) -> Table:
    """Load event lines with the same result as `load_lines`, also storing the data that `roll_back_files` needs."""
    validated = judge_event_lines(lines, table.layout.salts).select(
        "row_key", *_LINE_COLUMNS, "verdict", "payload"
    )
    with cached(validated):
        quarantine(table).upsert(build_quarantine_rows(validated), REJECTED_LINES)
        in_multiple_files = (F.min("file_path") < F.max("file_path")).alias(
            "several_files"
        )
        with cached(
            _deduplicate_lines(accepted(validated), ["row_key"], in_multiple_files)
        ) as deduplicated:
            shared_keys = KeySet(deduplicated.where("several_files").select("row_key"))
            rival_lines(table).upsert(
                _deduplicate_lines(
                    shared_keys.narrow(accepted(validated)), CANDIDATE_LINES.keys
                ),
                CANDIDATE_LINES,
            )
            return table.upsert(
                _to_event_rows(deduplicated), EVENT_ROWS, staging=staging, ranged=True
            )


def roll_back_files(table: Table, files: DataFrame) -> KeySet:
    """Roll back the given files (`file_path`) as if they had never been loaded, and return the affected keys.

    Stored cells, earlier loads and lines from other files are restored where they now take precedence. The rollback
    is atomic for readers and idempotent. It only applies to files loaded by `load_withdrawably`, and cannot restore
    versions that compaction has since discarded.
    """
    rollback_paths = KeySet(files.select("file_path"))
    candidates = rival_lines(table)
    snapshot = table.newest().taking(EVENT_ROWS)
    # A single scan finds both the affected keys and the segments to rewrite.
    rows_to_remove = checkpoint_to_shared_dir(
        rollback_paths.select(snapshot.only(EVENT_ROWS).versions()).select(
            "row_key", "segment_no"
        )
    )
    affected_keys = KeySet(rows_to_remove.select("row_key"))
    # Remove the candidates first: a retry relies on the main table's rows to detect unfinished work.
    candidates.remove(
        candidates.newest(), rollback_paths.select, rollback_paths.exclude
    )
    if affected_keys.count:
        replacements = _deduplicate_lines(
            candidates.newest().narrowed_to(affected_keys).versions(), ["row_key"]
        )
        restored = table.stage(
            _to_event_rows(affected_keys.select(replacements)), EVENT_ROWS, ranged=True
        )
        table.remove(
            snapshot,
            lambda _: rows_to_remove,
            rollback_paths.exclude,
            EVENT_ROWS,
            added=[restored],
        )
    return affected_keys


def summarise_rollback(
    before: Snapshot,
    after: Snapshot,
    affected_keys: KeySet,
    output_fields: Sequence[str],
) -> DataFrame:
    """Report the outcome and current `output_fields` of each key that existed before a rollback.

    `after` is the snapshot produced by the rollback. The comparison covers only the rows in `affected_keys`, and only
    the 14 cells that a load can write.
    """
    # A rollback never stores a key in a new format, so one scan serves both snapshots and splits their keys identically.
    mixed_keys = before.keys_in_both_forms() if before.is_mixed else None
    parts = zip(
        before.narrowed_to(affected_keys).parts(mixed_keys),
        after.parts(mixed_keys),
        strict=True,
    )
    comparison = union_all(
        _join_previous_versions(current, previous, affected_keys)
        for previous, current in parts
    )

    def count_cells(condition: str) -> Column:
        matches = f"zip_with(earlier, coalesce(versions, array()), (old, new) -> old IS NOT NULL AND {condition})"
        return F.expr(
            f"bigint(coalesce(array_size(filter({matches}, holds -> holds)), 0))"
        )

    counts = {
        "cells_removed": count_cells("new IS NULL"),
        "cells_restored": count_cells("old != new"),
    }
    has_changes = F.col("cells_removed") + F.col("cells_restored") > 0
    return comparison.withColumns(counts).select(
        key_hex(),
        F.when(F.col("cells").isNull(), "removed")
        .when(has_changes, "restored")
        .otherwise("kept")
        .alias("outcome"),
        F.coalesce("cells", F.lit(0)).alias("cells"),
        *counts,
        "written_at",
        *(
            F.col("versions")[EVENT_FIELDS.index(name)]["cell_value"].alias(name)
            for name in output_fields
        ),
    )


def _deduplicate_lines(
    lines: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    latest_line = F.max(
        F.struct(*(name for name in _LINE_COLUMNS if name not in key_columns))
    ).alias("best")
    return (
        lines.groupBy(*key_columns)
        .agg(latest_line, *aggregates)
        .select("*", "best.*")
        .drop("best")
    )


def _to_event_rows(deduplicated: DataFrame) -> DataFrame:
    return with_event_fields(deduplicated.repartitionByRange("row_key"))


def _join_previous_versions(
    current: TablePart, previous: TablePart, affected_keys: KeySet
) -> DataFrame:
    """Join `_get_row_states(current)` to the previous versions (`earlier`) of `affected_keys`, including deleted keys."""
    states = _get_row_states(current)
    previous_versions = affected_keys.select(
        _get_row_states(previous).selectExpr("row_key", "versions AS earlier")
    )
    if current.kind == EVENT_ROWS:
        return union_all(
            [
                previous_versions.join(affected_keys.narrow(states), "row_key", "left"),
                affected_keys.exclude(states),
            ]
        )
    # Cells are already grouped by key, so the full outer join needs no extra shuffle.
    return previous_versions.join(states, "row_key", "full")


def _get_row_states(part: TablePart) -> DataFrame:
    """Return each key's cell count, latest write time and the `versions` of its 14 event cells (null if missing)."""
    if part.kind == EVENT_ROWS:
        versions = (
            named_struct(written_at=F.col("loaded_at"), cell_value=F.col(name))
            for name in EVENT_FIELDS
        )
        states = part.rows.select(
            "row_key",
            F.lit(len(EVENT_FIELDS)).cast("long"),
            "loaded_at",
            F.array(*versions),
        )
    else:
        source_conditions = (
            event_field(name, family=part.family).is_source() for name in EVENT_FIELDS
        )
        versions = (
            F.max(F.when(is_source, F.struct("written_at", "cell_value")))
            for is_source in source_conditions
        )
        states = pivot_cells(
            part.rows, [], F.count("*"), F.max("written_at"), F.array(*versions)
        )
    return states.toDF("row_key", "cells", "written_at", "versions")
