"""Sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998; Schindelhauer and Schomaker, 2005).

Each key is assigned to its highest-scoring shard. A score depends only on the key and the shard, so adding a shard or
raising its weight only moves records into it, and removing it only moves its own records. Runs entirely in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import quote_identifier, named_struct
from saltwing.operators.ordering import RunningAggregate, with_running_aggregates
from saltwing.sources.key_sets import KeySet
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Number of blocks per shard, so that slot numbering can be distributed across tasks.
SLOT_BLOCKS = 1024

# Skew threshold: an id with more rows than this is numbered by multiple tasks.
ROWS_PER_ID = 100_000

# Either a count of equally weighted shards numbered from 0, or a mapping from shard number to weight.
ShardSpec = int | Mapping[int, float]


def shard_for_key(key: Column, shards: ShardSpec) -> Column:
    """Return the shard for a key. Shards receive keys in proportion to their weight, so weight 0 receives none.

    Keys are hashed as strings, so 7 in any integer type maps to the same shard as '7'. Null is treated as ''.
    """
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not all(0 <= weight < math.inf for weight in weights.values()) or not any(
        weights.values()
    ):
        raise ValueError(
            "weights must be finite and not negative, and some shard needs one above zero"
        )
    candidates_sql = ", ".join(
        f"({shard:d} AS shard, {float(weight)}D AS weight)"
        for shard, weight in weights.items()
    )
    key_str = F.coalesce(key.cast("string"), F.lit(""))

    def score_shard(candidate: Column) -> Column:
        # Map the top 52 bits of the hash to a uniform value in the open interval (0, 1).
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_str, candidate["shard"]), 12) + 0.5
        ) / 2.0**52
        return named_struct(
            bid=-candidate["weight"] / F.log(uniform), shard=candidate["shard"]
        )

    # Coalesce makes the result non-nullable; otherwise a join on the shard would recompute the scores for its null check.
    return F.coalesce(
        F.array_max(F.transform(F.expr(f"array({candidates_sql})"), score_shard))[
            "shard"
        ],
        F.lit(0),
    )


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    id_col: str = "doc_id",
    key_col: str | None = None,
    blocks: int = SLOT_BLOCKS,
    rows_per_id: int = ROWS_PER_ID,
) -> DataFrame:
    """Add each row's `shard` and its `slot`, a contiguous zero-based index within the shard.

    Rows are sharded by `key_col`, which defaults to the id; pass another column to co-locate groups. Slots are
    ordered by a hash of the id, which randomises row order and lets tasks number a shard in parallel, even if it holds
    a single key. Rows with a duplicate or null id get their slots in arbitrary order, and are spread across tasks if
    they exceed `rows_per_id`. Existing `shard` or `slot` columns are replaced, and empty input gives empty output.
    The ids are evaluated several times, so they must be deterministic.
    """
    data_cols = [
        quote_identifier(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    id_str = F.col(quote_identifier(id_col)).cast("string")
    sharded_df = df.select(
        F.struct(*data_cols).alias("row"),
        id_str.alias("name"),
        shard_for_key(F.col(quote_identifier(key_col or id_col)), shards).alias(
            "shard"
        ),
        F.xxhash64(id_str).alias("draw"),
    )
    sharded_df = _assign_blocks(sharded_df, blocks, rows_per_id)
    numbered_df = with_running_aggregates(
        sharded_df, ["shard"], ["draw", "name"], slot=RunningAggregate("sum", F.lit(1))
    )
    return numbered_df.select("row.*", "shard", "slot")


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write sharded rows to a new directory as Parquet, partitioned by `shard`, with consecutive slots in each file."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _assign_blocks(df: DataFrame, blocks: int, rows_per_id: int) -> DataFrame:
    """Add a `block` derived from the id hash `draw`. Rows of a skewed id are salted into the extra blocks after it."""
    blocks_df = df.withColumn("block", F.pmod("draw", F.lit(blocks)) * (blocks + 1))
    skewed_keys = KeySet(
        df.groupBy("draw").count().where(F.col("count") > rows_per_id).select("draw")
    )
    if not skewed_keys.count:
        return blocks_df
    # Identical rows can only be salted by input position, so checkpoint them to keep the blocks stable across reads.
    salt = 1 + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    salted_df = checkpoint_to_shared_dir(
        skewed_keys.select(blocks_df).withColumn("block", F.col("block") + salt)
    )
    return skewed_keys.exclude(blocks_df).unionByName(salted_df)
