"""Conversions between wide rows and cells, the (row key, family, qualifier) format of a key/value store.

Functions that take cells accept multiple versions and duplicates of each, and use the latest by `written_at`. Cells
read from a table carry that table's column family, which is used to look up event fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from saltwing.functions.text import collection_date, flag, integer
from saltwing.schema import DEFAULT_FAMILY, EVENT_QUALIFIERS
from saltwing.sources.kinds import own_family

CELL_KEY = ["row_key", "family", "qualifier"]

# A key's 14 event cells form one bundle, and every other cell is its own bundle. Grouping by bundle reduces a typical
# row to one record before the shuffle, while a key with very many qualifiers stays distributed across tasks.
BUNDLE_KEY = ["row_key", "other_family", "other_qualifier"]

_TYPE_CONVERTERS = {
    "string": lambda text: text,
    "int": integer,
    "boolean": flag,
    "date": collection_date,
}


@dataclass(frozen=True)
class Field:
    """A named, typed column populated from one cell. `type` is string, int, boolean or date.

    Dates are parsed from any supported format and returned as strings in the search collection's format.
    """

    name: str
    qualifier: str
    type: str = "string"
    family: str = DEFAULT_FAMILY

    def __post_init__(self) -> None:
        if self.type not in _TYPE_CONVERTERS:
            raise ValueError(
                f"field {self.name} has the type {self.type}; choose from {', '.join(_TYPE_CONVERTERS)}"
            )

    @property
    def column_type(self) -> str:
        return "string" if self.type == "date" else self.type

    def within(self, cells: DataFrame) -> Field:
        """Return a copy of this field with the column family of the table that `cells` was read from."""
        return replace(self, family=own_family(cells))

    def is_source(self) -> Column:
        """Return whether a cell matches this field's family and qualifier."""
        return (F.col("qualifier") == self.qualifier) & (F.col("family") == self.family)

    def convert(self, text: Column) -> Column:
        """Convert `text` to this field's type, returning null for invalid values."""
        return _TYPE_CONVERTERS[self.type](text)

    def current(self) -> Column:
        """Return an aggregate for this field's latest value in a row. It never falls back to an older version."""
        # Converting first gives integers and booleans a fixed-width buffer, which Spark aggregates without sorting.
        is_source = self.is_source()
        value = F.when(is_source, self.convert(F.col("cell_value")))
        return F.max_by(value, F.when(is_source, F.col("written_at"))).alias(self.name)


def event_field(name: str, type: str = "string", family: str = DEFAULT_FAMILY) -> Field:
    """Return the `Field` for the named column of an event line."""
    return Field(name, EVENT_QUALIFIERS[name], type, family)


def is_event_cell(family: str = DEFAULT_FAMILY) -> Column:
    """Return whether a cell holds one of the 14 event fields."""
    return (F.col("family") == family) & F.col("qualifier").isin(
        *EVENT_QUALIFIERS.values()
    )


def count_event_cells(family: str = DEFAULT_FAMILY) -> Column:
    """Return an aggregate counting how many of the 14 event cells are present. A bitmask avoids a distinct count."""
    position = F.array_position(
        F.lit(list(EVENT_QUALIFIERS.values())), F.col("qualifier")
    ).cast("int")
    bit = F.when(
        F.col("family") == family, F.call_function("shiftleft", F.lit(1), position)
    ).otherwise(0)
    return F.bit_count(F.shiftright(F.bit_or(bit), 1))


def latest_version() -> Column:
    """Return an aggregate for a cell's `latest` struct(written_at, cell_value), breaking ties by greatest value."""
    return F.max(F.struct("written_at", "cell_value")).alias("latest")


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell."""
    return cells.groupBy(*CELL_KEY).agg(latest_version()).select(*CELL_KEY, "latest.*")


def pivot_cells(
    cells: DataFrame, fields: Sequence[Field], *aggregates: Column
) -> DataFrame:
    """Pivot to one row per key with the fields' latest values and any extra aggregates, in a single shuffle."""
    return cells.groupBy("row_key").agg(
        *(field.current() for field in fields), *aggregates
    )


def pivot_cells_with_count(cells: DataFrame, fields: Sequence[Field] = ()) -> DataFrame:
    """Pivot like `pivot_cells`, adding the number of distinct `cells` per key."""
    event_cell_count = count_event_cells(own_family(cells)).alias("cells")
    bundles = _group_by_bundle(cells).agg(
        event_cell_count, *(field.current() for field in fields)
    )
    cell_count = F.sum(
        F.col("cells") + F.col("other_qualifier").isNotNull().cast("int")
    ).alias("cells")
    return bundles.groupBy("row_key").agg(
        cell_count, *(F.max(field.name).alias(field.name) for field in fields)
    )


def bundle_cells(cells: DataFrame) -> DataFrame:
    """Collect the latest cells into one row per `BUNDLE_KEY`, as a `cells` array of at most 14 elements.

    Expressions that depend only on the key are then evaluated once per bundle, and the key is shuffled only once.
    """
    version = F.struct("written_at", "cell_value")
    event_columns = [
        (F.lit(own_family(cells)), F.lit(qualifier))
        for qualifier in sorted(EVENT_QUALIFIERS.values())
    ]
    cell_structs = []
    for family, qualifier in [
        *event_columns,
        (F.col("other_family"), F.col("other_qualifier")),
    ]:
        latest = F.max(
            F.when(
                (F.col("qualifier") == qualifier) & (F.col("family") == family), version
            )
        )
        cell_structs.append(
            latest.withField("family", family).withField("qualifier", qualifier)
        )
    return _group_by_bundle(cells).agg(
        F.array_compact(F.array(*cell_structs)).alias("cells")
    )


def wide_event_rows(cells: DataFrame) -> DataFrame:
    """Return one row per key with the 14 event fields, the sorted `other_cells` names and the latest `written_at`."""
    family = own_family(cells)
    other_cells = F.collect_set(
        F.when(~is_event_cell(family), F.array("family", "qualifier"))
    )
    other_names = F.sort_array(
        F.transform(other_cells, lambda cell: F.array_join(cell, ":"))
    )
    fields = [event_field(name, family=family) for name in EVENT_QUALIFIERS]
    return pivot_cells(
        cells,
        fields,
        other_names.alias("other_cells"),
        F.max("written_at").alias("written_at"),
    )


def _group_by_bundle(cells: DataFrame) -> GroupedData:
    is_other_cell = ~is_event_cell(own_family(cells))
    key_columns = {
        f"other_{name}": F.when(is_other_cell, F.col(name))
        for name in ("family", "qualifier")
    }
    return cells.withColumns(key_columns).groupBy(*BUNDLE_KEY)
