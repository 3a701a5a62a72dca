"""Tests that block-wise operators match a single-pass computation over each full group."""

import random

import pytest
from pyspark.sql import functions as F

from saltwing.functions.columns import bucket_index
from saltwing.operators import hot_groups, ordering
from saltwing.operators.file_groups import connected_components
from saltwing.operators.ordering import (
    RunningAggregate,
    magnitude_block,
    range_join,
    aggregate_ranges,
    with_position,
    with_running_aggregates,
)
from saltwing.operators.quantiles import compute_series_quantiles
from saltwing.operators.runs import downsample_points, find_runs
from saltwing.operators.series import extract_chunks
from saltwing.operators.time_joins import Span, asof_join_points, join_span_statistics
from saltwing.schema import SERIES_ROW_SCHEMA
from tests.support.build import make_series_row
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(params=[0, 10**6], ids=["spread", "direct"])
def both_ways(request, many_partitions):
    """Run the test twice: once with every group treated as skewed, and once with none."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hot_groups, "MAX_POINTS_IN_ROW", request.param)
        yield


def make_series_df(spark, points):
    """Build a DataFrame of two overlapping chunks from (offset, reading) points."""
    rows = [
        make_series_row(("F", "S", 0), "175", *zip(*chunk))
        for chunk in (points[::2], points[1::2])
    ]
    return extract_chunks(spark.createDataFrame(rows, SERIES_ROW_SCHEMA))


def make_events_at_every_offset(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "'F' fleet", "'S' sn", "0L optime_ms", "id offset_ms"
    )


def test_running_aggregates_carry_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (g, offset, rng.choice([None, *range(9)]))
        for g in "ab"
        for offset in rng.sample(range(-90, 90), 50)
    ]
    df = spark.createDataFrame(rows, "g string, at int, v int").withColumn(
        "block", bucket_index(F.col("at"), 7)
    )
    value = F.col("v")
    aggregates = {
        "before": RunningAggregate("sum", value),
        "after": RunningAggregate("min", value, "after"),
        "top": RunningAggregate("max", value, "all"),
    }

    def filter_values(group, predicate):
        return [
            v
            for g, offset, v in rows
            if g == group and v is not None and predicate(offset)
        ]

    expected = [
        (
            g,
            offset,
            v,
            sum(filter_values(g, offset.__gt__)),
            min(filter_values(g, offset.__lt__), default=None),
            max(filter_values(g, lambda _: True)),
        )
        for g, offset, v in rows
    ]
    assert_same_rows(with_running_aggregates(df, ["g"], ["at"], **aggregates), expected)


def test_skewed_group_positions_are_computed_across_multiple_blocks(spark):
    df = spark.createDataFrame(
        [("hot", -n) for n in range(900)] + [("cold", 0)], "g string, at int"
    )
    assert (
        ordering.with_range_blocks(df, ["g", "at"])
        .groupBy("block")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 300
    )
    assert_same_rows(
        with_position(df, ["g"], ["at"]),
        [("hot", -n, 900 - n) for n in range(900)] + [("cold", 0, 1)],
    )


def test_magnitude_blocks_are_monotonic(spark):
    values = [
        -3e38,
        -2.0,
        -1.0,
        -0.5,
        -5e-324,
        0.0,
        5e-324,
        1e-45,
        0.5,
        1.0,
        1.2,
        2.0,
        3e38,
    ]
    df = spark.createDataFrame([(value,) for value in values], "v double")
    blocks = [
        row[1] for row in sorted(df.select("v", magnitude_block(F.col("v"))).collect())
    ]
    assert blocks == sorted(set(blocks))


def test_range_join_and_aggregation_handle_any_range_width(spark, monkeypatch):
    monkeypatch.setattr(ordering, "PAGE_ROWS", 4)
    monkeypatch.setattr(ordering, "_PAGES_PER_LIST", 3)
    rng = random.Random(2)
    keys = sorted(rng.sample(range(400), 150))
    bounds = [
        (rng.randrange(-5, 405), rng.choice([None, *range(0, 410, 10)]))
        for _ in range(60)
    ]
    bounds += [
        (keys[3], keys[3]),
        (keys[3], keys[4]),
        (keys[3], keys[4]),
        (0, None),
        (500, None),
    ]
    keys_by_range = [
        [key for key in keys if low <= key and (high is None or key < high)]
        for low, high in bounds
    ]
    rows_df = spark.createDataFrame(
        [(key, 2 * key) for key in keys], "key int, weight int"
    )
    ranges_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(bounds)], "n int, low int, high int"
    )

    expected_pairs = [
        (n, 2 * key, position)
        for n, matches in enumerate(keys_by_range)
        for position, key in enumerate(matches, 1)
    ]
    assert_same_rows(range_join(rows_df, ranges_df), expected_pairs)
    expected_totals = [
        (
            n,
            len(matches),
            2 * sum(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        for n, matches in enumerate(keys_by_range)
    ]
    assert_same_rows(aggregate_ranges(rows_df, ranges_df, "weight"), expected_totals)


@pytest.mark.parametrize("block_ms", [1, 16, 1000])
@pytest.mark.parametrize("max_gap_ms", [None, 3])
def test_runs_are_independent_of_block_size(spark, block_ms, max_gap_ms):
    rng = random.Random(3)
    samples = [
        (g, rng.random() < 0.8, offset)
        for g in "ab"
        for offset in sorted(rng.sample(range(-200, 200), 170))
    ]
    runs = []
    for group, state, offset in samples:
        last_run = runs[-1] if runs and runs[-1]["g"] == group else None
        if (
            last_run
            and last_run["state"] == state
            and (max_gap_ms is None or offset - last_run["to"] <= max_gap_ms)
        ):
            last_run.update(to=offset, n=last_run["n"] + 1)
            continue
        if last_run:
            last_run["next"] = offset
        runs.append(
            {
                "g": group,
                "state": state,
                "from": offset,
                "to": offset,
                "next": None,
                "n": 1,
            }
        )
    df = spark.createDataFrame(samples, "g string, state boolean, from_ms int")
    df = df.selectExpr("*", "from_ms to_ms", "1 n")
    assert_same_rows(
        find_runs(df, ["g"], max_gap_ms, {"n": F.sum}, block_ms),
        [tuple(r.values()) for r in runs],
    )


def test_downsampling_keeps_full_resolution_only_near_flagged_points(spark):
    points = [
        (offset, float(offset in (-1000, 900_000)))
        for offset in range(-300_000, 3_000_000, 1000)
    ]
    samples_df = downsample_points(
        make_series_df(spark, points),
        F.lit(True),
        F.col("reading") > 0,
        F.count("*").alias("points"),
    )
    samples = samples_df.select("from_ms", "to_ms", "points").collect()
    assert {
        (-2000, -2000, 1),
        (-1000, -1000, 1),
        (0, 262_000, 263),
        (900_000, 900_000, 1),
    } <= set(samples)
    assert sum(sample.points for sample in samples) == len(points) > 5 * len(samples)


@pytest.mark.usefixtures("both_ways")
def test_quantiles_use_nearest_rank(spark):
    rng = random.Random(6)
    points = [(offset, float(rng.randrange(-30, 30))) for offset in range(-3, 99)]
    sorted_readings = sorted(reading for _, reading in points)
    quantiles_df = compute_series_quantiles(
        make_series_df(spark, [*points, (99, float("nan"))]),
        low=0.25,
        middle=0.5,
        top=1.0,
    )
    assert_same_rows(
        quantiles_df,
        [
            (
                "F",
                "S",
                0,
                "175",
                102,
                -3,
                98,
                sorted_readings[25],
                sorted_readings[50],
                sorted_readings[101],
            )
        ],
    )


def test_asof_join_matches_latest_point_at_or_before_event(spark):
    points = [(-2_000_000, 9.0), (-3, 1.0), (0, 2.0), (0, 5.0), (0, 3.0), (4, -1.0)]
    chunks_df = make_series_df(spark, [*points, (2, float("inf"))])
    joined_df = asof_join_points(
        make_events_at_every_offset(spark, -5, 7), chunks_df
    ).select("offset_ms", "last.*")
    assert_same_rows(
        joined_df,
        [
            (event_offset, *max(point for point in points if point[0] <= event_offset))
            for event_offset in range(-5, 7)
        ],
    )


def test_span_statistics_match_band_join(spark):
    rng = random.Random(4)
    points = [(rng.randrange(-40, 40), float(rng.randrange(100))) for _ in range(25)]
    spans = {"a": Span(-5, -1), "b": Span(0, 5), "c": Span(7, 11)}
    events_df = make_events_at_every_offset(spark, -60, 60)
    chunks_df = make_series_df(spark, points)

    def compute_stats(event_offset, span):
        readings = [
            reading
            for offset, reading in points
            if span.from_ms <= offset - event_offset <= span.to_ms
        ]
        return (
            (len(readings), sum(readings) / len(readings), min(readings), max(readings))
            if readings
            else (0, None, None, None)
        )

    expected = [
        (event_offset, *(compute_stats(event_offset, span) for span in spans.values()))
        for event_offset in range(-60, 60)
    ]
    actual = (
        join_span_statistics(events_df, chunks_df, spans)
        .select("offset_ms", *spans)
        .collect()
    )
    assert sorted(actual) == [
        row for row in expected if any(stats[0] for stats in row[1:])
    ]


@pytest.mark.parametrize("step_ms", [10_000_000, 40_000, 1000])
def test_time_joins_handle_long_series_with_any_event_count(spark, step_ms):
    chunks_df = make_series_df(
        spark, [(offset, float(offset // 100)) for offset in range(0, 20_000_000, 100)]
    )
    offsets = range(0, 20_000_000, step_ms)
    events_df = make_events_at_every_offset(spark, 0, len(offsets)).withColumn(
        "offset_ms", F.col("offset_ms") * step_ms
    )
    asof_df = asof_join_points(events_df, chunks_df).select("offset_ms", "last.reading")
    assert sorted(asof_df.collect()) == [(offset, offset / 100) for offset in offsets]
    span_stats_df = join_span_statistics(
        events_df, chunks_df, {"next": Span(1, 900)}
    ).select("offset_ms", "next.mean")
    assert sorted(span_stats_df.collect()) == [
        (offset, offset / 100 + 5) for offset in offsets
    ]


def test_spans_of_different_lengths_are_rejected(spark):
    with pytest.raises(ValueError):
        join_span_statistics(
            spark.range(1), spark.range(1), {"short": Span(0, 1), "long": Span(0, 9)}
        )


def test_connected_components_of_long_chains_and_star_graphs(spark):
    rng = random.Random(5)
    chains = [list(range(0, 130)), rng.sample(range(200, 330), 130)]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    edges += [(999, leaf) for leaf in range(400, 500)] * 2
    components = [*chains, [999, *range(400, 500)]]
    expected = [
        (f"{node:03d}", f"{min(component):03d}")
        for component in components
        for node in component
        if node != min(component)
    ]
    edges_df = spark.createDataFrame(
        [(f"{a:03d}", f"{b:03d}") for a, b in edges], "node string, lower string"
    )
    assert_same_rows(connected_components(edges_df), expected)
