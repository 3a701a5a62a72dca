"""Single table scans by key range, prefix, exact key, key pattern or aircraft."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.keys import aircraft_salt, build_row_key, logical_key
from saltwing.layout import Layout
from saltwing.operators.cells import Field
from saltwing.operators.contents import table_cells, table_rows
from saltwing.sources.snapshots import Snapshot
from saltwing.sources.tables import Table


@dataclass(frozen=True)
class Scan:
    """A scan of the keys in [`start`, `stop`), in unsigned byte order, that contain a match for the regex `pattern`.

    An empty bound means unbounded. Bounds are pushed down to Parquet and prune regions; the pattern filters the rest.
    """

    start: bytes = b""
    stop: bytes = b""
    pattern: str | None = None

    @classmethod
    def of_prefix(cls, prefix: bytes, pattern: str | None = None) -> Scan:
        trimmed_prefix = prefix.rstrip(b"\xff")
        return cls(
            prefix,
            trimmed_prefix and trimmed_prefix[:-1] + bytes([trimmed_prefix[-1] + 1]),
            pattern,
        )

    @classmethod
    def of_key(cls, key: bytes, pattern: str | None = None) -> Scan:
        return cls(key, key + b"\x00", pattern)

    @classmethod
    def of_aircraft(cls, table: Table, fleet: str, serial_number: str) -> Scan:
        """Build a prefix scan for one aircraft. Its row keys share a single salt and sort newest operation first."""
        aircraft = table.spark.range(1).select(
            F.lit(fleet).alias("fleet"), F.lit(serial_number).alias("sn")
        )
        prefix = build_row_key(
            aircraft_salt(table.layout.salts), logical_key(F.lit(""))
        )
        return cls.of_prefix(bytes(aircraft.select(prefix).first()[0]))

    def in_range(self) -> Column:
        key = F.col("row_key")
        if self.stop == self.start + b"\x00":
            return key == self.start
        return (
            (key >= self.start) & (key < self.stop) if self.stop else key >= self.start
        )

    def matches(self) -> Column:
        """Return the regex predicate. Keys are decoded as one character per byte, so they need not be valid UTF-8."""
        return (
            F.decode("row_key", "ISO-8859-1").rlike(self.pattern)
            if self.pattern
            else F.lit(True)
        )

    def regions(self, layout: Layout) -> range:
        """Return the regions that overlap the key range."""
        if not self.stop:
            return range(layout.region_at(self.start), layout.regions)
        last_region = layout.region_at(self.stop)
        stops_at_boundary = last_region > 0 and self.stop == layout.start_key(
            last_region
        )
        return range(
            layout.region_at(self.start),
            last_region if stops_at_boundary else last_region + 1,
        )

    def over(self, table: Table) -> Snapshot:
        """Return the table's latest snapshot, filtered by this scan."""
        snapshot = table.newest()
        return snapshot.where(
            self.in_range() & self.matches(), self.regions(snapshot.layout)
        )


def scan_table(table: Table, scan: Scan) -> DataFrame:
    """Return the current rows matching the scan, in the table's storage schema."""
    return scan.over(table).read()


def scan_cells(table: Table, scan: Scan) -> DataFrame:
    """Return the current cells of the rows matching the scan."""
    return table_cells(scan.over(table))


def scan_rows(table: Table, scan: Scan, fields: Sequence[Field] = ()) -> DataFrame:
    """Return one row per matching key, with the selected fields and its cell count in `cells`."""
    return table_rows(scan.over(table), fields)


def count_rows_and_cells(df: DataFrame) -> DataFrame:
    """Return the `row_count` and total `cell_count` of a DataFrame with per-row cell counts in `cells`."""
    return df.agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum("cells"), F.lit(0)).alias("cell_count"),
    )
