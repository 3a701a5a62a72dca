"""Skew-aware joins and pairwise comparisons within buckets that keep tasks balanced when the data has hot keys."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.llm.arrays import batch_ranges, run_bounds
from saltwing.sources.key_sets import (
    FILTER_BYTES_PER_KEY,
    KeyBloomFilter,
    estimate_size,
)
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Maximum number of salt values that one key's rows are spread across in a shuffle join.
NUM_SALTS = 1024

NO_CLIQUE = -1

# Callback that receives a batch of complete tiles and their boundary offsets.
TileComparison = Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch]


class SkewAwareLookup:
    """A checkpointed lookup table with a size estimate and few rows per key, for joining to data with skewed keys."""

    def __init__(self, table: DataFrame) -> None:
        self.table = checkpoint_to_shared_dir(table)
        self.size = estimate_size(self.table)

    def join(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        salt_by: str,
        how: str = "inner",
        names: Sequence[str] = (),
    ) -> DataFrame:
        """Join `df` to the lookup table, renaming the lookup columns to `names` if given.

        A small lookup table is broadcast. Otherwise `df` is salted by its `salt_by` column, and each lookup row is
        replicated only to the salts that occur for its key, which scans `df` twice. For a salted inner join, `df` is
        first pruned with a Bloom filter of the lookup keys.
        """
        lookup_df = self.table.toDF(*(names or self.table.columns))
        if self.size.is_small:
            return df.join(F.broadcast(lookup_df), list(join_keys), how)
        if how == "inner":
            df = KeyBloomFilter(
                lookup_df.select(*join_keys), FILTER_BYTES_PER_KEY * self.size.rows
            ).narrow(df)
        salted_df = df.withColumn(
            "_salt", F.pmod(F.xxhash64(salt_by), F.lit(NUM_SALTS))
        )
        salted_lookup_df = (
            salted_df.select(*join_keys, "_salt")
            .distinct()
            .join(lookup_df, list(join_keys))
        )
        return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop(
            "_salt"
        )


def compare_in_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    tile_rows: int,
    compare: TileComparison,
    schema: str,
) -> DataFrame:
    """Compare all pairs of rows within each bucket, in tiles of at most roughly `tile_rows` rows.

    Each tile is sorted by the id column `node`. A small bucket is a single tile. An oversized bucket is split into
    slices, and each slice and each pair of slices forms a tile that can be processed independently. The added `side`
    column is 0 in a single-slice tile, and 1 or 2 in a two-slice tile.

    Rows that share an optional `clique` value other than `NO_CLIQUE` need not be compared with each other. The largest
    clique in a bucket gets its own slices, which are paired only with the slices of the remaining rows.
    """
    if "clique" in df.columns:
        clique = F.col("clique")
        counts_df = df.groupBy(*bucket_cols, "clique").count()
    else:
        clique = F.lit(NO_CLIQUE)
        counts_df = df.selectExpr(*bucket_cols, f"{NO_CLIQUE} AS clique", "1 AS count")
    clique_size = F.when(F.col("clique") != NO_CLIQUE, F.col("count"))
    bucket_sizes_df = counts_df.groupBy(*bucket_cols).agg(
        F.sum("count").alias("size"),
        F.max_by("clique", clique_size).alias("core"),
        F.coalesce(F.max(clique_size), F.lit(0)).alias("core_size"),
    )
    oversized_buckets_df = bucket_sizes_df.where(F.col("size") > tile_rows).selectExpr(
        *bucket_cols,
        "core",
        f"int(ceil(2 * core_size / {tile_rows})) AS core_slices",
        f"int(ceil(2 * (size - core_size) / {tile_rows})) AS slices",
    )
    in_largest_clique = clique == F.col("core")
    own_slice = F.col("own")
    other_slice = F.col("other")
    node_hash = F.hash("node")
    num_slices = F.greatest("slices", F.lit(1))
    total_slices = num_slices + F.coalesce("core_slices", F.lit(0))
    tiled_df = (
        SkewAwareLookup(oversized_buckets_df)
        .join(df, bucket_cols, "node", "left")
        .withColumn(
            "own",
            F.when(
                in_largest_clique, num_slices + F.pmod(node_hash, "core_slices")
            ).otherwise(F.pmod(node_hash, num_slices)),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_largest_clique, num_slices).otherwise(total_slices) - 1,
                )
            ),
        )
        .select(
            *df.columns,
            (
                F.least(own_slice, other_slice).cast("long") * total_slices
                + F.greatest(own_slice, other_slice)
            ).alias("tile"),
            F.when(own_slice == other_slice, 0)
            .when(own_slice < other_slice, 1)
            .otherwise(2)
            .cast("byte")
            .alias("side"),
        )
    )
    tile_cols = [*bucket_cols, "tile"]

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in rebatch_by_group(batches, tile_cols):
            for start, stop in batch_ranges(bounds, tile_rows):
                yield compare(
                    batch[bounds[start] : bounds[stop]],
                    bounds[start : stop + 1] - bounds[start],
                )

    return (
        tiled_df.repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols, "node")
        .mapInArrow(compare_batches, schema)
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by numeric keys so that no group spans batches, yielding each batch with its group bounds."""
    pending_group = None
    for batch in filter(len, batches):
        batch = (
            batch
            if pending_group is None
            else pa.concat_batches([pending_group, batch])
        )
        bounds = run_bounds(*(batch[key].to_numpy() for key in keys))[:-1]
        pending_group = batch[bounds[-1] :]
        yield batch[: bounds[-1]], bounds
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])
