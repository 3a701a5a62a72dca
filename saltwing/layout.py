"""Table partitioning: row key salts and the regions they are grouped into."""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwing.functions.keys import decode_uint_prefix, salt_bytes
from saltwing.schema import DEFAULT_FAMILY

# A salt is stored as a signed 16-bit integer.
MAX_SALTS = 32767

# Default maximum region size (14 GiB), which can be overridden per table.
DEFAULT_REGION_BYTES = 15032385536


@dataclass(frozen=True)
class Layout:
    """A table's salts, regions and column family. Stored with the table to keep writers and readers consistent."""

    regions: int = 10
    salts_per_region: int = 10
    family: str = DEFAULT_FAMILY
    max_region_bytes: int = DEFAULT_REGION_BYTES

    def __post_init__(self) -> None:
        if not self.family:
            raise ValueError("a table needs a column family")
        if self.regions < 1 or self.salts_per_region < 1:
            raise ValueError("regions and salts per region must be at least 1")
        if self.salts > MAX_SALTS:
            raise ValueError(
                f"{self.salts} salts are more than the {MAX_SALTS} that a row key can hold"
            )

    @property
    def salts(self) -> int:
        return self.regions * self.salts_per_region

    def start_key(self, region: int) -> bytes:
        """Return the inclusive start key of a region."""
        return (region * self.salts_per_region).to_bytes(2, "big")

    def region_at(self, key: bytes) -> int:
        """Return the region containing `key`: the last one whose start key is <= `key`."""
        return max(bisect_right(range(self.regions), key, key=self.start_key) - 1, 0)

    def region_of(self, row_key: Column) -> Column:
        """Column equivalent of `region_at`. Every key maps to a region, even if it is malformed."""
        prefix = decode_uint_prefix(F.rpad(row_key, 2, F.lit(b"\x00")), 2)
        # A one-byte key sorts just before the first salt that begins with that byte.
        salt = F.when(F.length(row_key) >= 2, prefix).otherwise(
            F.greatest(prefix - 1, F.lit(0))
        )
        return F.least(
            F.floor(salt / self.salts_per_region), F.lit(self.regions - 1)
        ).cast("int")

    def region_before(self, stop_key: Column) -> Column:
        """Return the last region that can contain a key below `stop_key`. A null stop key means unbounded."""
        region = self.region_of(stop_key)
        is_start_key = (region > 0) & (
            stop_key == salt_bytes(region * self.salts_per_region)
        )
        return (
            F.when(stop_key.isNull(), self.regions - 1)
            .when(is_start_key, region - 1)
            .otherwise(region)
        )


STANDARD_LAYOUT = Layout()
