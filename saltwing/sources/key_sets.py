"""Filter a large DataFrame by a set of keys, choosing the join strategy from the size of the set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import starmap
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import quote_identifier
from saltwing.layout import Layout
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Maximum in-memory size of any broadcast in this library.
MAX_BROADCAST_BYTES = 32 << 20

# Predicate pushdown limits for skipping Parquet row groups and pages. Larger key sets are pushed down as ranges.
MAX_PUSHED_KEYS = 1000
MAX_PUSHED_RANGES = 16

# Maximum number of 16-word pages in a Bloom filter. Each page takes under 200 bytes when broadcast.
MAX_FILTER_PAGES = MAX_BROADCAST_BYTES // 200
_PAGE_WORDS = 16

# Bloom filter bytes per key, up to the size cap. Above MAX_FILTERED_KEYS, most rows would pass as false positives.
FILTER_BYTES_PER_KEY = 4
MAX_FILTERED_KEYS = 75_000_000

# Hash table overhead per row, excluding its values.
_ROW_OVERHEAD_BYTES = 32


class SizeEstimate(NamedTuple):
    """Row count and estimated broadcast size of a DataFrame."""

    rows: int
    bytes: int

    @property
    def is_small(self) -> bool:
        return self.bytes <= MAX_BROADCAST_BYTES


def estimate_size(df: DataFrame) -> SizeEstimate:
    """Estimate the size of a materialized DataFrame with string, binary, fixed-width and numeric array columns."""

    def estimate_column_bytes(name: str, type_name: str) -> Column:
        if type_name in ("string", "binary"):
            return F.coalesce(F.octet_length(name), F.lit(0)) + 8
        return (
            F.coalesce(F.array_size(name), F.lit(0)) * 8 + 24
            if type_name.startswith("array")
            else F.lit(8)
        )

    row_count, total_bytes = df.agg(
        F.count("*"),
        F.sum(sum(starmap(estimate_column_bytes, df.dtypes), _ROW_OVERHEAD_BYTES)),
    ).first()
    return SizeEstimate(row_count, total_bytes or 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough. Otherwise joins shuffle it as usual."""
    return F.broadcast(df) if estimate_size(df).is_small else df


def build_range_predicate(name: str, ranges: Sequence[tuple[Any, Any]]) -> Column:
    """Build a compact Parquet pushdown predicate covering at least the given ascending, inclusive ranges.

    An upper bound of None means unbounded.
    """
    group_size = max(1, math.ceil(len(ranges) / MAX_PUSHED_RANGES))
    groups = (
        ranges[start : start + group_size]
        for start in range(0, len(ranges), group_size)
    )
    bounds = ((group[0][0], group[-1][1]) for group in groups)
    column = F.col(name)
    return reduce(
        or_,
        (
            column >= low if high is None else column.between(low, high)
            for low, high in bounds
        ),
        F.lit(False),
    )


class KeyBloomFilter:
    """A Bloom filter over a DataFrame of key columns, with no false negatives and few false positives.

    Its size is capped, so it can be broadcast for any number of keys and never shuffles the probed rows. The false
    positive rate is 1 in 1,000 at 5 million keys, 1 in 35 at 20 million, and higher beyond that. The filter is built
    lazily. Lower `max_bytes` to get a smaller filter when the key count is known to be low.
    """

    # A key's hash selects a page, a word within that page, and four bits within that word.
    _WORD = f"int(shiftright(_hash, 24) & {_PAGE_WORDS - 1})"
    _BITS = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    _PASSES = f"(_words[{_WORD}] | {_BITS}) = _words[{_WORD}]"

    def __init__(self, keys: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> None:
        self._hash = f"xxhash64({', '.join(f'cast({quote_identifier(name)} AS {dtype})' for name, dtype in keys.dtypes)}) AS _hash"
        self._page = f"shiftrightunsigned(_hash, 28) % {min(max_bytes // (8 * _PAGE_WORDS) + 1, MAX_FILTER_PAGES)}"
        hashed_df = keys.selectExpr(self._hash)
        positions_df = hashed_df.selectExpr(self._page, self._WORD, self._BITS).toDF(
            "_page", "word", "bits"
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {word}, bits, 0))" for word in range(_PAGE_WORDS)
        )
        self._pages = F.broadcast(
            positions_df.groupBy("_page").agg(F.expr(f"array({words_sql}) AS _words"))
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows that might match a key."""
        return self._probe(rows, "left_semi")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches."""
        return self._probe(rows, "left_semi"), self._probe(rows, "left_anti")

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column indicating whether each row might match a key."""
        return (
            self._probe(rows, "left")
            .withColumn(name, F.col("_page").isNotNull())
            .drop("_page", "_words")
        )

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        hashed_df = rows.selectExpr("*", self._hash)
        return hashed_df.join(
            self._pages, F.expr(f"_page = {self._page} AND {self._PASSES}"), how
        ).drop("_hash")


class KeySet:
    """A deduplicated, checkpointed DataFrame of key columns with a size estimate."""

    def __init__(self, keys: DataFrame) -> None:
        self.keys = checkpoint_to_shared_dir(keys.distinct())
        size = estimate_size(self.keys)
        self.count = size.rows
        self._is_small = size.is_small
        # If the keys are too large to broadcast, a Bloom filter still keeps most rows out of the join's shuffle.
        self._is_filtered = not size.is_small and size.rows <= MAX_FILTERED_KEYS

    def select(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key (semi join)."""
        return self._join(self.narrow(rows) if self._is_filtered else rows, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that match no key (anti join)."""
        if not self._is_filtered:
            return self._join(rows, "left_anti")
        candidates_df, unmatched_df = self._filter().split(rows)
        return self._join(candidates_df, "left_anti").unionByName(unmatched_df)

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter rows by key without shuffling them. Large key sets may produce false positives.

        Use this for rows that will be aggregated and then joined with the keys anyway, so that hot keys are never
        shuffled before aggregation.
        """
        return (
            self._join(rows, "left_semi")
            if self._is_small
            else self._filter().narrow(rows)
        )

    def pruning(self, layout: Layout) -> tuple[Column, list[int]]:
        """Return the pushdown predicate and the regions to scan for a set of row keys."""
        if self.count <= MAX_PUSHED_KEYS and self._is_small:
            keys = [bytes(row.row_key) for row in self.keys.collect()]
            key_literals = ", ".join(f"X'{key.hex()}'" for key in keys) or "NULL"
            return F.expr(f"row_key IN ({key_literals})"), sorted(
                set(map(layout.region_at, keys))
            )
        bounds_df = self.keys.groupBy(layout.region_of(F.col("row_key"))).agg(
            F.min("row_key"), F.max("row_key")
        )
        region_bounds = {
            region: (min_key, max_key)
            for region, min_key, max_key in sorted(bounds_df.collect())
        }
        return build_range_predicate("row_key", list(region_bounds.values())), list(
            region_bounds
        )

    def _filter(self) -> KeyBloomFilter:
        return KeyBloomFilter(self.keys, FILTER_BYTES_PER_KEY * self.count)

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(
            F.broadcast(self.keys) if self._is_small else self.keys,
            self.keys.columns,
            how,
        )
