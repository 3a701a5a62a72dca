"""Archive old operations from the live tables and remove them from the search collection."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import union_all
from saltwing.functions.keys import extract_start_ms
from saltwing.operators.cells import CELL_KEY
from saltwing.sources.snapshots import TablePart
from saltwing.sources.tables import Table


def archive_operations(
    table_pairs: Iterable[tuple[Table, Table]],
    collection: Table | None,
    cutoff: datetime,
) -> None:
    """Move the rows of operations that started before `cutoff` from each live table to its archive.

    The start time comes from the row key alone, so rows with a malformed key are not archived. Archived rows keep their
    current cells and timestamps. A row is deleted from the live table only after its copy is published, and from the
    collection last. Each step is idempotent: the next run completes an interrupted one, and a run with nothing to
    archive writes nothing.
    """
    filter_expired = partial(_filter_by_start_cutoff, cutoff, True)
    filter_retained = partial(_filter_by_start_cutoff, cutoff, False)
    for live, archive in table_pairs:
        if live.path == archive.path:
            raise ValueError(f"the table at {live.path} cannot be its own archive")
        snapshot = live.newest()
        archive.ensure(snapshot.layout, snapshot.kind)
        if filter_expired(snapshot.versions()).isEmpty():
            continue
        for part in snapshot.sifted(filter_expired).parts():
            # Ingested line counts are summed across versions, so drop them to avoid double counting on a retry.
            archive.upsert(part.rows.drop(*part.kind.totals), part.kind)
        live.remove(snapshot, filter_expired, filter_retained)
    if collection and not (expired_docs := filter_expired(collection.read())).isEmpty():
        collection.upsert(
            expired_docs.select("row_key", F.lit(True).alias("deleted")),
            collection.kind,
        )


def row_inventory(table: Table) -> DataFrame:
    """Return each `row_key` of an event or series table with its number of `cells` and their latest `written_at`."""

    def summarise_part(part: TablePart) -> DataFrame:
        if part.kind.keys == CELL_KEY:
            rows = part.rows.groupBy("row_key").agg(F.count("*"), F.max("written_at"))
        else:
            rows = part.rows.select(
                "row_key",
                F.lit(len(part.kind.qualifiers)).cast("long"),
                part.kind.precedence[0],
            )
        return rows.toDF("row_key", "cells", "written_at")

    return union_all(map(summarise_part, table.newest().parts()))


def _filter_by_start_cutoff(time: datetime, wanted: bool, rows: DataFrame) -> DataFrame:
    is_expired = extract_start_ms(F.col("row_key")) * 1000 < F.unix_micros(F.lit(time))
    return rows.where(F.coalesce(is_expired, F.lit(False)) == wanted)
