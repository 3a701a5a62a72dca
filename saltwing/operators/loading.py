"""Load lines into tables: quarantine rejected lines, then stage and publish the valid rows."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.operators.lines import (
    CORRUPT,
    LOAD_KEYS,
    LineFormat,
    has_verdict,
    is_rejected,
    get_rejected_lines,
)
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import REJECTED_LINES
from saltwing.sources.landing import read_text_lines
from saltwing.sources.snapshots import WriteStep
from saltwing.sources.tables import Table
from saltwing.sources.workspace import cached, checkpoint_to_shared_dir


class MalformedLoadError(ValueError):
    """Raised when a strict load contains a malformed line. No rows are published."""


def quarantine(table: Table) -> Table:
    """Return the quarantine table that stores lines rejected by loads into `table`."""
    return table.companion("quarantine", REJECTED_LINES)


def build_quarantine_rows(
    validated: DataFrame, step: WriteStep | None = None
) -> DataFrame:
    """Return the rejected lines in the quarantine table's schema."""
    return get_rejected_lines(validated).withColumn(
        "batch_no", F.lit(step and step.number)
    )


def load_lines(
    lines: DataFrame,
    line_format: LineFormat,
    table: Table,
    staging_dir: str | None = None,
    step: WriteStep | None = None,
) -> Table:
    """Upsert the latest line per key, using the table's salt count. A failure leaves the table unchanged."""
    with validated_lines(lines, line_format, table) as validated:
        return load_validated_lines(validated, line_format, table, staging_dir, step)


def load_validated_lines(
    validated: DataFrame,
    line_format: LineFormat,
    table: Table,
    staging_dir: str | None = None,
    step: WriteStep | None = None,
) -> Table:
    """Like `load_lines`, but for lines that have already been validated."""
    quarantine(table).upsert(
        build_quarantine_rows(validated, step), REJECTED_LINES, step
    )
    return _upsert_rows(validated, line_format, table, staging_dir, step)


def load_lines_strict(
    lines: DataFrame,
    line_format: LineFormat,
    table: Table,
    staging_dir: str | None = None,
) -> DataFrame:
    """Publish only the loads that have no malformed lines, and return the outcome of each load.

    A corrupt payload indicates damage in transit rather than a bad export, so only that line is skipped. All rejected
    lines, fatal or skipped, are written to the quarantine table with their file paths.
    """
    is_fatal = is_rejected() & ~has_verdict(CORRUPT)
    with validated_lines(lines, line_format, table) as validated:
        load_stats = validated.groupBy(*LOAD_KEYS).agg(
            F.count_if(is_fatal).alias("fatal_lines"),
            F.count_if(has_verdict(CORRUPT)).alias("skipped_lines"),
            F.min(F.when(is_fatal, F.col("file_path"))).alias("first_bad_file"),
            (F.count_if(is_fatal) == 0).alias("published"),
            F.count_distinct("row_key").alias("rows_published"),
        )
        outcomes = checkpoint_to_shared_dir(
            load_stats.withColumn(
                "rows_published", F.expr("if(published, rows_published, 0)")
            )
        )
        quarantine(table).upsert(build_quarantine_rows(validated), REJECTED_LINES)
        valid_loads = KeySet(outcomes.where("published").select(*LOAD_KEYS))
        if line_format.costly:
            lines_to_publish = valid_loads.select(validated)
        else:
            lines_to_publish = line_format.judge(
                valid_loads.select(lines), table.layout.salts
            )
        _upsert_rows(lines_to_publish, line_format, table, staging_dir)
    return outcomes


def load_files(
    line_format: LineFormat,
    input_dir: str,
    staging_dir: str | None,
    table: Table,
    family: str,
    fleet: str,
    salts: int,
    loaded_at: datetime | None = None,
    strict: bool = False,
) -> Table:
    """Load a directory of text files as a single load for a fleet.

    `family` and `salts` must match the table's layout: lookups cannot find rows keyed with a different salt count.
    """
    layout = table.layout
    if (family, salts) != (layout.family, layout.salts):
        raise ValueError(
            f"the table has family {layout.family} and {layout.salts} salts, not {family} and {salts}"
        )
    lines = read_text_lines(table.spark, input_dir, fleet, loaded_at)
    if not strict:
        return load_lines(lines, line_format, table, staging_dir)
    failure = (
        load_lines_strict(lines, line_format, table, staging_dir)
        .where("NOT published")
        .first()
    )
    if failure:
        raise MalformedLoadError(
            f"{failure.fatal_lines} malformed lines, starting in {failure.first_bad_file}"
        )
    return table


def validated_lines(
    lines: DataFrame, line_format: LineFormat, table: Table
) -> AbstractContextManager[DataFrame]:
    """Return a context manager for the lines validated for `table`, cached if needed to decompress payloads once."""
    validated = line_format.judge(lines, table.layout.salts)
    return cached(validated) if line_format.costly else nullcontext(validated)


def _upsert_rows(
    validated: DataFrame,
    line_format: LineFormat,
    table: Table,
    staging_dir: str | None,
    step: WriteStep | None = None,
) -> Table:
    rows = line_format.rows(validated, ranged=True)
    rows = rows if step else rows.drop(line_format.bookkeeping)
    return table.upsert(rows, line_format.kind, step, staging_dir, ranged=True)
