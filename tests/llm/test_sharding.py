import math
import re
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from saltwing.llm import jobs
from saltwing.llm.sharding import assign_shards, shard_for_key, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, get_executed_plan


def reference_shard(key, weights):
    seed = xxhash.xxh64_intdigest(b"" if key is None else str(key).encode(), 42)

    def rendezvous_score(shard):
        unit_hash = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) / 2**64
        return -weights[shard] / math.log(unit_hash)

    return max(weights, key=rendezvous_score)


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 3: 2.5, 4: 0, 9: 6.5}
    counts = dict(
        spark.range(40_000)
        .groupBy(shard_for_key(F.col("id"), weights))
        .count()
        .collect()
    )
    assert counts == pytest.approx({0: 4000, 3: 10_000, 9: 26_000}, rel=0.05)


@pytest.mark.parametrize(
    ("after", "sources", "targets", "share"),
    [
        (5, {0, 1, 2, 3}, {4}, 1 / 5),
        ({0: 1, 2: 1, 3: 1}, {1}, {0, 2, 3}, 1 / 4),
        ({0: 3, 1: 1, 2: 1, 3: 1}, {1, 2, 3}, {0}, 1 / 4),
    ],
)
def test_resharding_moves_minimal_records(spark, after, sources, targets, share):
    assignments_df = spark.range(20_000).select(
        shard_for_key(F.col("id"), 4).alias("old"),
        shard_for_key(F.col("id"), after).alias("new"),
    )
    moved_rows = assignments_df.where("old != new").collect()
    assert ({row.old for row in moved_rows}, {row.new for row in moved_rows}) == (
        sources,
        targets,
    )
    assert len(moved_rows) == pytest.approx(20_000 * share, rel=0.05)


@pytest.mark.parametrize("key", ["doc_id", "text"])
def test_edge_case_rows_get_reference_shard_and_unique_slot(
    spark, many_partitions, key
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 30, -100),
        *[(5, "again")] * 4,
        (None, "x"),
        (None, None),
        (2**63 - 1, "x" * 10**6),
    ]
    docs_df = documents(spark, rows)
    assigned_df = assign_shards(docs_df, 3, key_col=key, blocks=7)
    actual = assigned_df.collect()
    assert sorted(assigned_df.columns) == sorted(docs_df.columns)
    assert Counter((row.doc_id, row.text, row.block) for row in actual) == Counter(
        (*row, "block") for row in rows
    )
    assert all(
        row.shard == reference_shard(row[key], dict.fromkeys(range(3), 1))
        for row in actual
    )
    assert_contiguous_slots(actual)


def test_slot_assignment_for_hot_key_is_spread_across_tasks(spark, many_partitions):
    assigned_df = assign_shards(
        spark.range(8000).withColumn("source", F.lit("hot")), 4, "id", "source"
    )
    slots_per_task = (
        assigned_df.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("slot"))
        .collect()
    )
    assert max(slot_count for _, slot_count in slots_per_task) < 1500


@pytest.mark.parametrize("crowded_id", [7, None])
def test_slot_assignment_for_skewed_id_is_spread_across_tasks(
    spark, many_partitions, crowded_id
):
    skewed_df = spark.range(12_000).select(
        F.when(F.col("id") % 3 == 1, crowded_id).otherwise(F.col("id")).alias("doc_id")
    )
    actual = (
        assign_shards(skewed_df, 4, rows_per_id=100)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    rows_per_task = Counter(row.task for row in actual if row.doc_id == crowded_id)
    assert rows_per_task.total() == 4000 and max(rows_per_task.values()) < 1000
    assert Counter(row[:2] for row in actual) == Counter(
        row[:2] for row in assign_shards(skewed_df, 4).collect()
    )
    assert_contiguous_slots(actual)


def test_written_shards_round_trip_through_parquet(spark, tmp_path):
    assigned_df = assign_shards(spark.range(500), 3, "id")
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *assigned_df.columns
    )
    assert sorted(written_df.collect()) == sorted(assigned_df.collect())


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 4).isEmpty()


@pytest.mark.parametrize(
    "shards", [0, {}, {0: 0}, {0: 1, 1: -1}, {0: math.inf}, {0: math.nan}]
)
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), shards)


def test_shard_manifest_job_covers_all_documents_without_python_udfs(spark, sample):
    texts = dict(
        jobs.read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    manifest_df = jobs.shard_manifest(spark, sample)
    rows = manifest_df.collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert {row.shard for row in rows} == set(range(16)) and {
        row.grown_shard for row in rows
    } == set(range(17))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(manifest_df))
