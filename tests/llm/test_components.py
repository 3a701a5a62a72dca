import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from saltwing.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    local_connected_components,
)
from saltwing.llm.skew import SkewAwareLookup, compare_in_tiles, rebatch_by_group
from tests.llm.corpus import find_connected_components, table
from tests.support.settings import cluster_like


@pytest.mark.parametrize("large", [False, True])
def test_labels_chain_star_and_random_graphs_with_min_node(spark, large):
    rng = random.Random(1)
    chain_nodes = rng.sample(range(-40, 40), 80)
    star_edges = [(1500, leaf) for leaf in range(1000, 1300)]
    random_edges = [rng.sample(range(2000, 2300), 2) for _ in range(200)]
    edges = [
        (max(edge), min(edge))
        for edge in [*pairwise(chain_nodes), *star_edges, *random_edges, *random_edges]
    ]
    with cluster_like(spark, large):
        actual = connected_components(table(spark, edges, EDGE_SCHEMA)).collect()
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual) == sorted(
        (node, min_node) for node, min_node in expected.items() if min_node < node
    )


def test_local_connected_components_match_reference():
    for seed in range(30):
        left, right = np.random.default_rng(seed).integers(60, size=(2, 2 * seed))
        assert dict(
            enumerate(local_connected_components(60, left, right))
        ) == find_connected_components(range(60), zip(left, right))


def test_large_lookup_join_spreads_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(6000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    )
    lookup = SkewAwareLookup(spark.range(3000).selectExpr("id AS key", "-id AS value"))
    joined = (
        lookup.join(df, ["key"], "id", "left")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(joined) == 6000 and all(
        row.value == (-row.key if row.key < 3000 else None) for row in joined
    )
    assert max(Counter(row.task for row in joined).values()) < 1000


def get_tile_pairs(df):
    """Return the node pairs compared with a tile size of 40, along with the row count of each pair's tile."""

    def generate_pairs(tiles, bounds):
        members = list(zip(tiles["node"].to_pylist(), tiles["side"].to_pylist()))
        pairs = [
            {"one": left, "other": right, "size": stop - start}
            for start, stop in pairwise(bounds)
            for (left, left_side), (right, right_side) in combinations(
                members[start:stop], 2
            )
            if left_side != right_side or left_side == 0
        ]
        return pa.RecordBatch.from_pylist(
            pairs, pa.schema(dict.fromkeys(["one", "other", "size"], pa.int64()))
        )

    return compare_in_tiles(
        df, ["bucket"], 40, generate_pairs, "one long, other long, size long"
    ).collect()


def test_tiling_skips_only_pairs_within_large_clique(spark):
    df = spark.range(400).selectExpr(
        "id AS node", "0 AS bucket", "if(id < 40, -1, if(id < 50, 1, 2)) AS clique"
    )
    assert sorted(row[:2] for row in get_tile_pairs(df)) == [
        pair for pair in combinations(range(400), 2) if pair[0] < 50
    ]


def test_skewed_bucket_pairs_are_compared_once_in_bounded_tiles(spark):
    df = spark.range(260).selectExpr(
        "id AS node", "if(id < 200, 0, id div 3) AS bucket"
    )
    pairs = get_tile_pairs(df)
    expected = [
        (a.node, b.node)
        for a, b in combinations(df.collect(), 2)
        if a.bucket == b.bucket
    ]
    assert sorted((row.one, row.other) for row in pairs) == expected
    assert max(row.size for row in pairs) < 70


def test_rebatch_merges_groups_that_span_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [2], [], [2, 3, 3], [4])
    ]
    groups = [
        batch["key"][start:stop].to_pylist()
        for batch, bounds in rebatch_by_group(batches, ["key"])
        for start, stop in pairwise(bounds)
    ]
    assert groups == [[1], [2, 2, 2], [3, 3], [4]]
