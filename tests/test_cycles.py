"""Test blockwise rainflow cycle counting against a reference implementation run on each full series."""

import random
from itertools import groupby, pairwise

import pytest

from saltwing.operators.load_cycles import count_cycles
from saltwing.operators.series import extract_chunks
from saltwing.plans.series.jobs import torque_cycle_counts
from saltwing.schema import SERIES_ROW_SCHEMA
from tests.support import plain
from tests.support.build import make_series_row
from tests.support.compare import assert_same_rows


def extract_cycles(points):
    """Return (range, is_full) for each rainflow cycle in the given (offset, reading) points."""
    values = [value for value, _ in groupby(dict(sorted(points)).values())]
    local_extrema = [
        b for a, b, c in zip(values, values[1:], values[2:]) if (a < b) != (b < c)
    ]
    reversals = values[:1] + local_extrema + values[1:][-1:]
    full_cycles = []
    i = 0
    while i + 4 <= len(reversals):
        a, b, c, d = reversals[i : i + 4]
        if abs(b - c) <= min(abs(a - b), abs(c - d)):
            full_cycles.append((abs(b - c), True))
            del reversals[i + 1 : i + 3]
            i = 0
        else:
            i += 1
    return full_cycles + [(abs(a - b), False) for a, b in pairwise(reversals)]


def expected_cycle_histogram(points_by_operation):
    cycles = [
        (operation, *cycle)
        for operation, points in points_by_operation.items()
        for cycle in extract_cycles(points)
    ]
    for bin_key, bin_cycles in plain.group_by(
        cycles, lambda cycle: (*cycle[0][:2], min(int(cycle[1] / 5), 20))
    ).items():
        operations, ranges, is_full = zip(*bin_cycles)
        yield *bin_key, sum(is_full), len(is_full) - sum(is_full), len(
            set(operations)
        ), max(ranges)


def test_torque_cycle_counts_match_reference(spark, dataset):
    torque = plain.group_by(
        (point for point in plain.good_points(dataset) if point.id == "175"),
        lambda point: point.operation,
    )
    points = {
        operation: [(point.offset, point.reading) for point in series]
        for operation, series in torque.items()
    }
    assert_same_rows(
        torque_cycle_counts(spark, dataset), expected_cycle_histogram(points)
    )


@pytest.mark.parametrize("block_ms", [1, 7, 100, 10**6])
def test_cycle_counts_with_ties_and_plateaus_are_independent_of_block_size(
    spark, block_ms
):
    rng = random.Random(1)
    points = {
        ("F", f"S{n % 7}", n): [
            (rng.randrange(-n, n), rng.randrange(-3, 4) * 20.0) for _ in range(n)
        ]
        for n in (*range(1, 30), 900)
    }
    rows = [
        make_series_row(operation, "175", *zip(*series))
        for operation, series in points.items()
    ]
    chunks_df = extract_chunks(spark.createDataFrame(rows, SERIES_ROW_SCHEMA))
    assert_same_rows(
        count_cycles(chunks_df, 5, 20, block_ms).drop("id"),
        expected_cycle_histogram(points),
    )
