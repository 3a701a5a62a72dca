"""Row kinds that a table can store, each with a schema, key columns and version precedence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.schema import (
    CELL_SCHEMA,
    DEFAULT_FAMILY,
    EVENT_FIELDS,
    EVENT_QUALIFIERS,
    LINE_SCHEMA,
    SERIES_KEYS,
    SERIES_QUALIFIERS,
    SERIES_ROW_SCHEMA,
)


@dataclass(frozen=True)
class RowKind:
    """Schema, keys and deduplication rules for a table's rows.

    The current version of a key is the one with the highest `precedence` (SQL expressions), with ties broken by the
    latest commit. `totals` maps columns that are instead aggregated across all versions to their SQL aggregate
    functions. A current row that fails the `live` predicate is a tombstone and is hidden from readers.
    For rows that can be unpivoted to cells, `qualifiers` maps columns to qualifiers, `cell_type` is the value type,
    and the first `precedence` entry is the cell version.
    """

    name: str
    schema: str
    keys: list[str]
    precedence: list[str] = field(default_factory=list)
    totals: dict[str, str] = field(default_factory=dict)
    live: str = "true"
    qualifiers: dict[str, str] = field(default_factory=dict)
    cell_type: str = "string"

    @property
    def by_row_key(self) -> bool:
        """Whether rows are sorted by row key, and therefore partitioned by region."""
        return self.keys[0] == "row_key"


# One wide row per event. `surplus` holds any text after the 14th field, so the full line can act as a tiebreaker.
# `lines`, the number of lines received for the key, is populated only by streaming jobs. `file_path` is populated
# only by loads that can be rolled back.
EVENT_ROWS = RowKind(
    "event rows",
    "row_key binary, fleet string, loaded_at timestamp, optime_ms bigint, ts_ms bigint, "
    + "".join(f"{name} string, " for name in EVENT_FIELDS)
    + "surplus string, lines bigint, file_path string",
    keys=["row_key"],
    precedence=["loaded_at", f"concat_ws(chr(9), {', '.join(EVENT_FIELDS)}, surplus)"],
    totals={"lines": "sum"},
    qualifiers=EVENT_QUALIFIERS,
)

# One row per series chunk. Loads copy `optime_ms` from the key so that readers can skip files by time.
# Only streaming jobs populate `line`, because the lines of one load can span several micro-batches.
SERIES_ROWS = RowKind(
    "series rows",
    f"{SERIES_ROW_SCHEMA}, optime_ms bigint, line string",
    keys=["row_key"],
    precedence=["written_at", "line"],
    qualifiers=SERIES_QUALIFIERS,
    cell_type="binary",
)

# Individually versioned cells of any family and qualifier. `origin` is 'load', 'legacy' or 'feed', or null for
# pre-existing cells; `seq` identifies the last change applied to the cell. Timestamp ties are broken by origin:
# change feed > load > pre-existing > migrated. `versions` is populated only by compactions that count versions.
CELLS = RowKind(
    "cells",
    f"{CELL_SCHEMA}, origin string, seq bigint, versions bigint",
    keys=["row_key", "family", "qualifier"],
    precedence=[
        "written_at",
        "CASE origin WHEN 'feed' THEN 2 WHEN 'load' THEN 1 WHEN 'legacy' THEN -1 ELSE 0 END",
        "if(origin = 'legacy', cell_value, NULL)",
    ],
    live="cell_value IS NOT NULL",
)

# Cells with binary values, as expected by a key-value store.
BINARY_CELLS = RowKind(
    "binary cells",
    "row_key binary, family string, qualifier string, written_at timestamp, cell_value binary",
    keys=["row_key", "family", "qualifier"],
    precedence=["written_at"],
)

# Cells pivoted to one row per key, for analysis.
WIDE_EVENTS = RowKind(
    "wide events",
    "row_key binary, "
    + "".join(f"{name} string, " for name in EVENT_FIELDS)
    + "other_cells array<string>, written_at timestamp",
    keys=["row_key"],
)

POINTS = RowKind(
    "points",
    "row_key binary, position int, fleet string, sn string, optime_ms bigint, id string, offset_ms int, "
    "ts_ms bigint, reading double, flag int",
    keys=["row_key", "position"],
)

MERGED_SERIES = RowKind(
    "merged series",
    "fleet string, sn string, optime_ms bigint, id string, chunks bigint, offsets array<int>, "
    "readings array<double>, flags array<int>",
    keys=SERIES_KEYS,
)

# `batch_no` is the micro-batch or load wave that processed the line, or null for a single-batch load.
REJECTED_LINES = RowKind(
    "rejected lines",
    f"{LINE_SCHEMA}, reason string, payload string, copies bigint, batch_no bigint",
    keys=["file_path", "fleet", "loaded_at", "line", "batch_no"],
)

# All versions of cells that could not be migrated to a new key.
REJECTED_CELLS = RowKind(
    "rejected cells", CELL_SCHEMA, keys=["row_key", "family", "qualifier", "written_at"]
)


def to_cells(
    df: DataFrame, kind: RowKind, family: str = DEFAULT_FAMILY, kept: Sequence[str] = ()
) -> DataFrame:
    """Unpivot event or series rows to cells in qualifier order, carrying over each row's version and `kept` columns."""
    if not kind.qualifiers:
        raise ValueError(f"{kind.name} have no cells")
    pairs = sorted(
        f"'{qualifier}', {kind.cell_type}({name})"
        for name, qualifier in kind.qualifiers.items()
    )
    cell = F.expr(f"stack({len(pairs)}, {', '.join(pairs)})").alias(
        "qualifier", "cell_value"
    )
    version = F.col(kind.precedence[0]).alias("written_at")
    return with_family_metadata(
        df.select("row_key", *kept, F.lit(family).alias("family"), version, cell),
        family,
    )


def with_family_metadata(cells_df: DataFrame, family: str) -> DataFrame:
    """Record the table's column family, which holds its event fields, in the schema metadata."""
    return cells_df.withMetadata("family", {"own_family": family})


def own_family(cells_df: DataFrame) -> str:
    """Return the source table's column family from the schema metadata, or the default if none is recorded."""
    return cells_df.schema["family"].metadata.get("own_family", DEFAULT_FAMILY)
