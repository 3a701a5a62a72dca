"""Test that approximate results stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from pyspark.sql import functions as F

from saltwing.operators.estimates import (
    propose_split_keys,
    probe_bloom_filter,
    write_bloom_filter,
)
from saltwing.plans.estimates import jobs
from saltwing.sources.files import HadoopFileSystem
from tests.support import plain
from tests.support.build import instant


def make_sequential_keys(spark, start, stop):
    return spark.range(start, stop).select(
        F.format_string("RW7|QK-312|%030d", "id").cast("binary").alias("row_key")
    )


def test_fleet_counts(spark, dataset):
    lines = plain.accepted_lines(dataset, "event")
    groups = plain.group_by(
        lines, lambda line: (line.fleet, f"{instant(line.operation[2]):%Y-%m}")
    )
    groups |= plain.group_by(lines, lambda line: (line.fleet, "all"))
    rows = jobs.approx_fleet_counts(spark, dataset).collect()
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for row in rows:
        group = groups[row[:2]]
        assert row.lines == len(group)
        distinct_sets = map(
            set, zip(*((line.operation[1], line.operation, line.key) for line in group))
        )
        for estimate, distinct in zip(
            [row.aircraft, row.operations, row.row_keys], distinct_sets
        ):
            assert estimate >= 1 and abs(estimate - len(distinct)) <= max(
                0.05 * len(distinct), 2
            )


def test_hot_aircraft(spark, dataset):
    counts = Counter(
        line.operation[:2] for line in plain.accepted_lines(dataset, "event")
    )
    salts = {
        aircraft: plain.salt("".join(aircraft))
        for aircraft, count in counts.items()
        if count >= 0.015 * counts.total()
    }
    expected = [
        (*aircraft, counts[aircraft], salt, salt // 10, counts.total())
        for aircraft, salt in salts.items()
    ]
    assert sorted(jobs.approx_hot_aircraft(spark, dataset).collect()) == sorted(
        expected
    )


def test_signal_quantiles(spark, dataset):
    points_by_signal = plain.group_by(
        plain.good_points(dataset), lambda point: (point.operation[0], point.id)
    )
    rows_by_signal = plain.group_by(
        sorted(jobs.approx_signal_quantiles(spark, dataset).collect()),
        lambda row: row[:2],
    )
    assert rows_by_signal.keys() == points_by_signal.keys()
    for signal_key, rows in rows_by_signal.items():
        values = sorted(point.reading for point in points_by_signal[signal_key])
        assert [(row.percentile, row.points) for row in rows] == [
            (p, len(values)) for p in (1, 25, 50, 75, 99)
        ]
        assert [row.reading for row in rows] == sorted(row.reading for row in rows)
        for row in rows:
            min_rank = bisect_left(values, row.reading)
            max_rank = bisect_right(values, row.reading)
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank < max_rank
                and min_rank - tolerance
                <= row.percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def test_split_keys(spark, dataset):
    keys = sorted({cell.row_key for cell in plain.read(dataset, "event_store")})
    expected = [
        (n, plain.upper_hex(keys[n * len(keys) // 16]), len(keys))
        for n in range(1, 16)
        if keys
    ]
    assert sorted(jobs.approx_split_keys(spark, dataset).collect()) == expected


def test_sampled_split_keys_ignore_cell_count_skew(spark):
    skewed_df = (
        make_sequential_keys(spark, 0, 100)
        .withColumn("cell", F.explode(F.sequence(F.lit(1), F.lit(2000))))
        .drop("cell")
    )
    splits = sorted(
        propose_split_keys(
            make_sequential_keys(spark, 0, 400_000).union(skewed_df)
        ).collect()
    )
    assert [split.split_no for split in splits] == list(range(1, 16))
    for split in splits:
        assert (
            abs(int(bytes.fromhex(split.split_hex)[-30:]) - split.split_no * 25_000)
            <= 4000
        )


def test_split_keys_repeat_when_fewer_keys_than_splits(spark):
    splits = propose_split_keys(make_sequential_keys(spark, 0, 2)).collect()
    assert sorted(split.split_no for split in splits) == list(range(1, 16))


def test_key_membership(spark, dataset):
    stored_keys = {cell.row_key for cell in plain.read(dataset, "event_store")}
    requests = plain.read(dataset, "key_requests")
    gets = [
        get
        for get in requests
        if get.request_kind == "get" and get.start_key is not None
    ]
    rows = jobs.approx_key_membership(spark, dataset).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (get.request_id, plain.upper_hex(get.start_key)) for get in gets
    )
    positives = {
        bytes.fromhex(row.key_hex) for row in rows if row.maybe_present is True
    }
    negatives = {
        bytes.fromhex(row.key_hex) for row in rows if row.maybe_present is False
    }
    assert not negatives & (stored_keys | positives) and positives | negatives == {
        get.start_key for get in gets
    }
    assert (
        len(positives - stored_keys)
        <= 0.02 * len((positives | negatives) - stored_keys) + 3
    )


def test_bloom_filter_size_and_accuracy(spark, tmp_path):
    path = str(tmp_path / "filter")
    write_bloom_filter(make_sequential_keys(spark, 0, 200_000), path)
    assert HadoopFileSystem(spark).size(path) < 4 * 200_000
    assert (
        probe_bloom_filter(make_sequential_keys(spark, 0, 200_000), "row_key", path)
        .where("NOT maybe_present")
        .isEmpty()
    )
    assert (
        probe_bloom_filter(
            make_sequential_keys(spark, 200_000, 300_000), "row_key", path
        )
        .where("maybe_present")
        .count()
        < 1000
    )
