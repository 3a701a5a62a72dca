"""Handle data skew by processing oversized groups separately.

Nearly every series is short enough to process within a single row, which is several times cheaper than distributing
it across tasks. Series are therefore sized first, and only long ones are distributed. Both strategies are exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.operators.series import point_count
from saltwing.schema import SERIES_KEYS
from saltwing.sources.key_sets import KeySet

# Maximum number of points for a series to be sorted within a single row.
MAX_POINTS_IN_ROW = 250_000

Strategy = Callable[..., DataFrame]


def find_long_series(chunks: DataFrame) -> KeySet:
    """Find series with more than `MAX_POINTS_IN_ROW` points. Empty chunks still take space, so each counts as one."""
    series_sizes = chunks.groupBy(*SERIES_KEYS).agg(
        F.sum(F.greatest(point_count(), F.lit(1))).alias("points")
    )
    return KeySet(
        series_sizes.where(F.col("points") > MAX_POINTS_IN_ROW).select(*SERIES_KEYS)
    )


def apply_with_skew_handling(
    hot_keys: KeySet,
    direct_strategy: Strategy,
    distributed_strategy: Strategy,
    *dfs: DataFrame,
) -> DataFrame:
    """Apply `distributed_strategy` to the hot groups and `direct_strategy` to the rest, then union the results."""
    if not hot_keys.count:
        return direct_strategy(*dfs)
    return direct_strategy(*map(hot_keys.exclude, dfs)).unionByName(
        distributed_strategy(*map(hot_keys.select, dfs))
    )
