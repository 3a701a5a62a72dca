"""Tests that the number of points per write task is bounded regardless of chunk length."""

from saltwing.operators import series
from saltwing.plans.series.jobs import series_points
from saltwing.sources import key_ranges
from saltwing.sources.exports import read_export
from tests.support.build import START_MS, packed, make_series_row, write_dataset
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    count_rows_per_write_task,
)

OPERATION = ("F", "A1", START_MS)


def test_skewed_chunk_is_split_across_write_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(key_ranges, "UNFOLDED_ROWS_PER_TASK", 2000)
    lengths = [30_000, *[100] * 20]
    chunks = [
        make_series_row(OPERATION, str(signal), range(count), range(count))
        for signal, count in enumerate(lengths)
    ]
    points = series_points(spark, write_dataset(tmp_path, {"param_store": chunks}))
    expected = [
        (str(signal), i, i, float(i))
        for signal, count in enumerate(lengths)
        for i in range(count)
    ]
    assert_same_rows(points.select("id", "position", "offset_ms", "reading"), expected)
    assert max(count_rows_per_write_task(points)) <= 3000


def test_splitting_chunks_keeps_unequal_length_arrays_aligned(spark, tmp_path):
    slice_size, chunks = series.POINTS_PER_PIECE, []
    lengths = [
        (0, 5, 5),
        (slice_size, slice_size + 1, 0),
        (slice_size + 1, slice_size, slice_size - 1),
        (3 * slice_size, 7, 4 * slice_size),
    ]
    for signal, (offset_count, value_count, flag_count) in enumerate(lengths):
        payloads = (
            bytes(i % 251 for i in range(flag_count)),
            packed(range(offset_count)) + b"x",
            packed(range(value_count)) + b"xy",
        )
        chunks.append(
            (
                *make_series_row(OPERATION, str(signal), [0], [0])[:3],
                "2",
                "discrete",
                *payloads,
            )
        )
    chunks_df = series.extract_chunks(
        read_export(
            spark, write_dataset(tmp_path, {"param_store": chunks}), "param_store"
        )
    )
    expected = collect_rows(series.points(chunks_df))
    assert len(expected) == 5 * slice_size + 1
    assert_same_rows(series.range_partition_points(chunks_df), expected)
