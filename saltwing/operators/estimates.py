"""Low-cost estimates with known error bounds, for planning loads and table layouts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.functions.keys import aircraft_salt
from saltwing.functions.text import utc_month
from saltwing.layout import STANDARD_LAYOUT, Layout
from saltwing.operators.key_health import get_distinct_keys
from saltwing.operators.lines import accepted
from saltwing.operators.ordering import RunningAggregate, with_position
from saltwing.operators.series import good_points
from saltwing.schema import AIRCRAFT_KEYS
from saltwing.sources.files import HadoopFileSystem

# HyperLogLog sketches of 2^15 registers have a standard error of about 0.6%.
SKETCH_REGISTER_BITS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# At this sample size, the probability that any split's rank is off by 1% of the table is below 1e-8.
SPLIT_SAMPLE_KEYS = 100_000

# One 64-bit word per four keys, with six bits set per key, gives a false positive rate of about 0.4%.
FILTER_KEYS_PER_WORD = 4
FILTER_BITS_PER_KEY = 6


def estimate_fleet_counts(validated_events: DataFrame) -> DataFrame:
    """Count lines and estimate distinct aircraft, operations and row keys per fleet and month, plus an 'all' rollup."""
    columns_by_metric = {
        "aircraft": ["sn"],
        "operations": ["sn", "optime_ms"],
        "row_keys": ["logical_key"],
    }
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), SKETCH_REGISTER_BITS).alias(name)
        for name, columns in columns_by_metric.items()
    )
    monthly_sketches = (
        accepted(validated_events)
        .groupBy("fleet", utc_month(F.col("optime_ms")).alias("op_month"))
        .agg(F.count("*").alias("lines"), *sketches)
    )
    return (
        monthly_sketches.withColumn(
            "op_month", F.explode(F.array("op_month", F.lit("all")))
        )
        .groupBy("fleet", "op_month")
        .agg(
            F.sum("lines").alias("lines"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in columns_by_metric
            ),
        )
    )


def find_hot_aircraft(
    validated_events: DataFrame,
    min_share: float = 0.015,
    layout: Layout = STANDARD_LAYOUT,
) -> DataFrame:
    """Find aircraft with at least `min_share` of the accepted lines, along with their target salt and region.

    Each task shuffles one counter per aircraft, which is as cheap as a sketch, so exact counts are used.
    """
    counts = (
        accepted(validated_events)
        .groupBy(*AIRCRAFT_KEYS)
        .agg(F.count("*").alias("lines"))
    )
    counts_with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("lines")).scalar()
    )
    hot_aircraft = counts_with_total.where(
        F.col("lines") >= F.col("total_lines") * min_share
    )
    salt = aircraft_salt(layout.salts)
    region = F.floor(salt / layout.salts_per_region).cast("int")
    return hot_aircraft.select(
        *AIRCRAFT_KEYS,
        "lines",
        salt.alias("salt"),
        region.alias("region"),
        "total_lines",
    )


def estimate_signal_quantiles(
    chunks: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of good-quality readings per fleet and signal."""
    quantiles = F.percentile_approx(
        "reading", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    signal_stats = (
        good_points(chunks)
        .groupBy("fleet", "id")
        .agg(F.count("*").alias("points"), quantiles.alias("reading"))
    )
    percentile_rows = F.inline(
        F.arrays_zip(F.lit(list(percentiles)).alias("percentile"), "reading")
    )
    return signal_stats.select("fleet", "id", "points", percentile_rows).select(
        "fleet", "id", "percentile", "points", "reading"
    )


def propose_split_keys(
    df: DataFrame, num_regions: int = 16, sample_size: int = SPLIT_SAMPLE_KEYS
) -> DataFrame:
    """Choose existing keys that split the distinct keys into nearly equal regions. Splits may fall within a salt.

    The split points are quantiles of a sample. Sampling by key hash avoids a bias towards keys with many cells.
    """
    key_count = get_distinct_keys(df).count()
    is_sampled = F.shiftrightunsigned(
        F.xxhash64("row_key"), 11
    ) < 2.0**53 * sample_size / max(key_count, 1)
    sample = with_position(
        get_distinct_keys(df.where(is_sampled)),
        [],
        ["row_key"],
        size=RunningAggregate("sum", F.lit(1), "all"),
    )
    all_splits = F.slice(F.sequence(F.lit(0), F.lit(num_regions - 1)), 2, num_regions)
    matching_splits = F.filter(
        all_splits,
        lambda split: F.floor(split * F.col("size") / num_regions) + 1
        == F.col("position"),
    )
    total_rows = F.lit(key_count).cast("long").alias("total_rows")
    return sample.select(
        F.explode(matching_splits).alias("split_no"), key_hex("split_hex"), total_rows
    )


def write_bloom_filter(df: DataFrame, path: str) -> None:
    """Write a Bloom filter of the row keys, about two bytes per key, to a new directory.

    All bits for a key fall in one 64-bit word, and each word is a row in a Parquet table. The filter is therefore
    built with an aggregation and probed with a join, and never has to fit on one machine.
    """
    approx_key_count = df.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("row_key"))
    ).first()[0]
    word_count = approx_key_count // FILTER_KEYS_PER_WORD + 1
    word_index, mask = _get_bloom_word_and_mask(F.col("row_key"), word_count)
    words = df.groupBy(word_index.alias("word_no")).agg(F.bit_or(mask).alias("bits"))
    words.sortWithinPartitions("word_no").write.parquet(f"{path}/words")
    HadoopFileSystem(df.sparkSession).write_json(
        f"{path}/filter.json", {"words": word_count}
    )


def probe_bloom_filter(requests: DataFrame, key_column: str, path: str) -> DataFrame:
    """Add `maybe_present` using only a saved Bloom filter. There are no false negatives and few false positives."""
    spark = requests.sparkSession
    word_index, mask = _get_bloom_word_and_mask(
        F.col(key_column),
        HadoopFileSystem(spark).read_json(f"{path}/filter.json")["words"],
    )
    words = spark.read.schema("word_no bigint, bits bigint").parquet(f"{path}/words")
    all_bits_set = (
        F.col("bits").bitwiseAND(mask).eqNullSafe(mask).alias("maybe_present")
    )
    return (
        requests.withColumn("word_no", word_index)
        .join(words, "word_no", "left")
        .select(*requests.columns, all_bits_set)
    )


def _get_bloom_word_and_mask(key: Column, word_count: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Each bit position in a 64-bit word takes six bits of the hash."""
    second_hash = F.xxhash64(F.xxhash64(key))
    bit_positions = (
        F.shiftright(second_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(FILTER_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(F.xxhash64(key), F.lit(word_count)), reduce(
        lambda mask, bit: mask.bitwiseOR(bit), bits
    )
