"""Range partitioning by key, so that each task can sort its output with little memory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from saltwing.session import INITIAL_PARTITIONS, SHUFFLE_PARTITIONS

# Sorting this many cells or points takes about 200 MB.
UNFOLDED_ROWS_PER_TASK = 1_000_000


def repartition_by_key_range(
    rows: DataFrame, *keys: str, unfolded: int = 0
) -> DataFrame:
    """Range-partition rows by key. `unfolded` is an upper bound on the cells or points they later explode into.

    Spark sizes tasks by shuffle bytes, a poor estimate when rows are exploded after the shuffle. In that case the
    partition count is based on the exploded row count, and is never below the session's initial partition count.
    """
    required_partitions = math.ceil(unfolded / UNFOLDED_ROWS_PER_TASK)
    spark = rows.sparkSession
    if required_partitions <= 1:
        return rows.repartitionByRange(*keys)
    initial_partitions = int(
        spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get(SHUFFLE_PARTITIONS)
    )
    return rows.repartitionByRange(
        max(
            required_partitions,
            initial_partitions,
            spark.sparkContext.defaultParallelism,
        ),
        *keys,
    )
