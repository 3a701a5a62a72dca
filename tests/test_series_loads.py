"""Tests for jobs that decompress payloads, checked against a Python reference because SQL cannot decompress them."""

from collections import Counter

from saltwing.plans.live import jobs as live
from saltwing.plans.load_checks import jobs as load_checks
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.plain import group_by, upper_hex

KINDS = ("event", "param")


def region(key):
    return int.from_bytes(key[:2], "big") // 10


def get_text_fields(row):
    return row.rdf, row.param_id, row.param_type


def get_array_fields(row):
    return row.flag_bytes, row.offset_bytes, row.value_bytes


def all_lines(dataset):
    return [line for kind in KINDS for line in plain.classify_lines(dataset, kind)]


def rejected(lines):
    return [line for line in lines if line.verdict not in ("accepted", "header")]


def test_param_rejects_match_reference(spark, dataset):
    lines = rejected(plain.classify_lines(dataset, "param"))
    line_counts = Counter(
        (line.file_path, line.line, line.verdict, line.payload) for line in lines
    )
    assert_same_rows(
        load_checks.param_rejects(spark, dataset),
        [(*line, count) for line, count in line_counts.items()],
    )


def test_reject_counts_match_reference(spark, dataset):
    counts = Counter(
        (line.kind, line.file_path, line.verdict)
        for line in rejected(all_lines(dataset))
    )
    assert_same_rows(
        load_checks.reject_counts(spark, dataset),
        [(*group_key, count) for group_key, count in counts.items()],
    )


def test_file_report_matches_reference(spark, dataset):
    expected = []
    for file_key, lines in group_by(
        all_lines(dataset), lambda line: (line.kind, line.file_path)
    ).items():
        status_counts = Counter(line.verdict for line in lines)
        keys = {line.key for line in lines if line.key}
        counts = (
            status_counts["header"],
            len(rejected(lines)),
            status_counts["corrupt_payload"],
            status_counts["accepted"],
        )
        expected.append((*file_key, len(lines), *counts, len(keys)))
    assert_same_rows(load_checks.load_file_report(spark, dataset), expected)


def test_key_collisions_match_reference(spark, dataset):
    expected = []
    for key, lines in group_by(
        plain.accepted_lines(dataset, "param"), lambda line: line.key
    ).items():
        ids = [line.fields[4] for line in lines]
        retained_id = plain.winner(lines).fields[4]
        if len(set(ids)) > 1:
            expected.append(
                (
                    upper_hex(key),
                    len(ids),
                    sorted(set(ids)),
                    retained_id,
                    len(ids) - ids.count(retained_id),
                )
            )
    assert_same_rows(load_checks.param_key_collisions(spark, dataset), expected)


def test_truncation_report_matches_reference(spark, dataset):
    truncated_payloads = [
        ((line.file_path, upper_hex(line.key), name), payload)
        for line in plain.accepted_lines(dataset, "param")
        for name, payload in line.payloads.items()
        if payload.cut_short
    ]
    expected = [
        (
            *group_key,
            len(entries),
            sum(p.packed_bytes for _, p in entries),
            sum(len(p.data) for _, p in entries),
        )
        for group_key, entries in group_by(
            truncated_payloads, lambda entry: entry[0]
        ).items()
    ]
    assert_same_rows(load_checks.param_truncation_report(spark, dataset), expected)


def test_streaming_merge_matches_reference(spark, dataset):
    chunks = [
        row
        for row in plain.loaded_series_rows(dataset)
        if plain.parse_row_key(row.row_key)
    ]
    expected = []
    for series_key, rows in group_by(
        chunks, lambda row: plain.parse_row_key(row.row_key)[:4]
    ).items():
        key_ordered_points = [
            point
            for row in sorted(rows, key=lambda row: row.row_key)
            for point in plain.decode_points(row)
        ]
        points = sorted(key_ordered_points, key=lambda point: point[0])
        expected.append(
            (
                *series_key,
                len(rows),
                *([point[i] for point in points] for i in range(3)),
            )
        )
    assert_same_rows(live.param_stream_merge(spark, dataset), expected)


def test_streaming_operation_status_matches_reference(spark, dataset):
    accepted_lines = [line for line in all_lines(dataset) if line.key]
    expected = []
    for operation, lines in group_by(
        accepted_lines, lambda line: line.operation
    ).items():
        first_event_at, first_series_at = (
            min((line.loaded_at for line in lines if line.kind == kind), default=None)
            for kind in KINDS
        )
        status = (
            "complete"
            if first_event_at and first_series_at
            else "events_only" if first_event_at else "series_only"
        )
        expected.append(
            (
                *operation,
                first_event_at,
                first_series_at,
                status,
                (
                    max(first_event_at, first_series_at)
                    if first_event_at and first_series_at
                    else None
                ),
            )
        )
    assert_same_rows(live.stream_operation_match(spark, dataset), expected)
