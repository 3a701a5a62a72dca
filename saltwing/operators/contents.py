"""Read a table as cells or as rows of fields, regardless of its storage format.

Each reader accepts a table or a snapshot, which may be filtered to a set of keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import count_non_null_columns, union_all
from saltwing.operators.cells import CELL_KEY, Field, pivot_cells_with_count
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import CELLS, to_cells
from saltwing.sources.snapshots import TablePart, Snapshot
from saltwing.sources.tables import Table


def table_parts(table: Table | Snapshot) -> list[TablePart]:
    """Return the parts of a table for callers that group cells by key.

    Exported cells include their older versions, because selecting the latest would duplicate the caller's shuffle.
    """
    snapshot = _resolve_snapshot(table)
    if snapshot.kind == CELLS and [
        segment.attached for segment in snapshot.segments
    ] == [True]:
        return [TablePart(snapshot.versions(), CELLS, snapshot.layout.family)]
    return snapshot.parts()


def table_cells(table: Table | Snapshot) -> DataFrame:
    """Return the current cells of a table, whether it stores cells, event rows or series rows."""
    return union_all(map(_part_to_cells, _resolve_snapshot(table).parts()))


def cell_history(table: Table | Snapshot) -> DataFrame:
    """Like `table_cells`, but keep older versions where that is cheaper. All cell operators accept them."""
    return union_all(map(_part_to_cells, table_parts(table)))


def table_rows(table: Table | Snapshot, fields: Sequence[Field] = ()) -> DataFrame:
    """Return the key, cell count (`cells`) and requested fields of each current row.

    In a derived table, such as a search collection, each non-null value counts as a cell.
    """
    snapshot = _resolve_snapshot(table)
    if not fields and snapshot.has_versions and snapshot.kind.qualifiers:
        # With fixed qualifiers, every version of a row has the same cells, so only the keys need to be read.
        keys = snapshot.versions().select("row_key").distinct()
        return _part_to_rows(
            TablePart(keys, snapshot.kind, snapshot.layout.family), fields
        )
    return union_all(_part_to_rows(part, fields) for part in table_parts(snapshot))


def lookup_rows_by_key(table: Table | Snapshot, keys: KeySet) -> DataFrame:
    """Return the current rows whose row key is in `keys`."""
    return keys.select(_resolve_snapshot(table).narrowed_to(keys).read())


def resolve_field_column(field: Field, part: TablePart) -> str | None:
    """Return the column that stores a field's cell in wide-format rows, or None if there is none."""
    columns = {
        (part.family, qualifier): name
        for name, qualifier in part.kind.qualifiers.items()
    }
    return columns.get((field.family, field.qualifier))


def field_values(part: TablePart, fields: Sequence[Field]) -> list[Column]:
    """Return typed field columns read directly from wide-format rows, without unpivoting to cells."""
    raw_values = (
        F.expr(resolve_field_column(field, part) or "NULL").cast(part.kind.cell_type)
        for field in fields
    )
    return [
        field.convert(raw_value).alias(field.name)
        for field, raw_value in zip(fields, raw_values)
    ]


def _resolve_snapshot(table: Table | Snapshot) -> Snapshot:
    return table.newest() if isinstance(table, Table) else table


def _part_to_cells(part: TablePart) -> DataFrame:
    cells = (
        part.rows
        if part.kind.keys == CELL_KEY
        else to_cells(part.rows, part.kind, part.family)
    )
    return cells.select(*CELL_KEY, "written_at", "cell_value")


def _part_to_rows(part: TablePart, fields: Sequence[Field]) -> DataFrame:
    rows, kind = part.rows, part.kind
    if kind.keys == CELL_KEY:
        return pivot_cells_with_count(rows, fields)
    cell_count = (
        F.lit(len(kind.qualifiers))
        if kind.qualifiers
        else count_non_null_columns(rows.drop(*kind.keys, "region"))
    )
    return rows.select(
        *kind.keys, cell_count.cast("long").alias("cells"), *field_values(part, fields)
    )
