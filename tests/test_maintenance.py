"""Tests for routing lines to fleet tables, file rollback, archiving and incremental collection updates."""

from datetime import timedelta
from itertools import permutations

import pytest

from saltwing.layout import Layout
from saltwing.operators import documents
from saltwing.operators.archiving import archive_operations, row_inventory
from saltwing.operators.cells import event_field
from saltwing.operators.changes import apply_changes
from saltwing.operators.contents import table_cells, table_rows
from saltwing.operators.documents import (
    DATE_FIELDS,
    read_live_documents,
    mapped_fields,
    update_collection,
)
from saltwing.operators.lines import EVENT_LINES, SERIES_LINES
from saltwing.operators.loading import load_lines, quarantine
from saltwing.operators.routing import load_fleets, get_unrouted_quarantine
from saltwing.operators.withdrawal import (
    load_withdrawably,
    roll_back_files,
    summarise_rollback,
)
from saltwing.schema import CELL_SCHEMA, CHANGE_SCHEMA, LINE_SCHEMA
from saltwing.sources.exports import read_export
from saltwing.sources.files import HadoopFileSystem
from saltwing.sources.kinds import CELLS
from saltwing.sources.tables import Table
from saltwing.sources.workspace import get_shared_dir
from tests.support import plain
from tests.support.build import (
    START_MS,
    make_event_line,
    instant,
    make_series_line,
    week,
    write_dataset,
)
from tests.support.compare import (
    assert_same_rows,
    collect_rows,
    scanned_rows,
    count_shuffled_rows,
)
from tests.support.settings import cluster_like

MAPPING = [*mapped_fields("duration"), DATE_FIELDS[0]]


def key(offset, start_ms=START_MS):
    return plain.row_key("F", "A1", start_ms, "7", offset)


def lines(spark, *specs):
    """Build a DataFrame of event lines from (file path, load week, offset, duration) tuples."""
    rows = [
        (path, "F", week(load_week), make_event_line(offset=offset, dur=dur))
        for path, load_week, offset, dur in specs
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1)


def upsert_cells(table, *cells):
    return table.ensure().upsert(
        table.spark.createDataFrame(list(cells), CELL_SCHEMA).coalesce(1), CELLS
    )


def read_durations(table):
    rows = table_rows(table, [event_field("dur")]).collect()
    return {plain.parse_row_key(row.row_key)[-1]: (row.cells, row.dur) for row in rows}


def fail_at_commit(monkeypatch, commit_index):
    """Make the upcoming commit at the given zero-based index fail, and return a context that expects the error."""
    original_commit = Table._commit
    remaining = iter(range(commit_index, -99, -1))

    def commit_or_fail(*args):
        if next(remaining) == 0:
            raise RuntimeError("power cut")
        original_commit(*args)

    monkeypatch.setattr(Table, "_commit", commit_or_fail)
    return pytest.raises(RuntimeError, match="power cut")


def test_unrouted_and_rejected_lines_are_quarantined_once(spark, warehouse):
    table = warehouse.table("F:event").create(Layout(2, 3, "g"))
    rows = [
        ("a", "F", week(1), make_event_line()),
        ("a", "F", week(1), "short"),
        ("b", "f", week(1), make_event_line()),
    ]
    for _ in range(2):
        assert list(
            load_fleets(
                spark.createDataFrame(rows, LINE_SCHEMA), EVENT_LINES, warehouse
            )
        ) == ["F:event"]
    assert table.read().count() == 1
    assert_same_rows(
        quarantine(table).read().select("file_path", "reason", "copies"),
        [("a", "short_line", 1)],
    )
    assert_same_rows(
        get_unrouted_quarantine(warehouse, EVENT_LINES)
        .read()
        .select("file_path", "reason"),
        [("b", "no_table")],
    )


def test_routing_scans_input_once_for_all_fleets(spark, warehouse, tmp_path):
    raw_lines = ["short", *(make_event_line(offset=offset) for offset in range(50))]
    rows = [("a", fleet, week(1), line) for line in raw_lines for fleet in "FGH"]
    lines_df = read_export(
        spark, write_dataset(tmp_path, {"event_lines": rows}), "event_lines"
    )
    tables = [warehouse.table(f"{fleet}:event").create() for fleet in "FGH"]
    with scanned_rows(spark) as scan_counts:
        load_fleets(lines_df, EVENT_LINES, warehouse)
    assert [table.read().count() for table in tables] == [50, 50, 50]
    assert sum(scan_counts) == len(rows)


@pytest.mark.parametrize(
    "line_format, text",
    [(EVENT_LINES, make_event_line()), (SERIES_LINES, make_series_line([0], [1.0]))],
)
def test_routing_handles_nulls_duplicates_and_unusual_fleet_names(
    spark, warehouse, line_format, text
):
    unnamed_table, slash_table, unused_table = (
        warehouse.table(f"{fleet}:{line_format.name}").create()
        for fleet in ("", "a/b", "idle")
    )
    fleet_lines = [
        ("", text),
        ("a/b", text),
        ("a/b", None),
        ("a/b", ""),
        (None, text),
        ("other", text),
        ("other", None),
    ]
    duplicated_df = spark.createDataFrame(
        [("a", fleet, week(1), line) for fleet, line in fleet_lines * 2], LINE_SCHEMA
    ).coalesce(1)
    load_fleets(duplicated_df, line_format, warehouse)
    assert [
        table.read().count() for table in (unnamed_table, slash_table, unused_table)
    ] == [1, 1, 0]
    columns = ["line", "reason", "payload", "copies"]
    assert_same_rows(
        quarantine(slash_table).read().select(columns),
        [(None, "bad_optime", None, 2), ("", "short_line", None, 2)],
    )
    unrouted_df = get_unrouted_quarantine(warehouse, line_format).read().select(columns)
    assert_same_rows(
        unrouted_df, [(text, "no_table", None, 2), (None, "no_table", None, 2)]
    )


def test_failed_routing_cleans_up_temporary_files(spark, warehouse, monkeypatch):
    with fail_at_commit(monkeypatch, 0):
        load_fleets(lines(spark, ("a", 1, 1, "1")), EVENT_LINES, warehouse)
    assert not [
        name
        for name in HadoopFileSystem(spark).names(f"{get_shared_dir(spark)}/saltwing")
        if name.startswith("temporary")
    ]


@pytest.mark.parametrize("turns", [["ab"], *permutations("ab")])
def test_rollback_in_any_order_matches_never_loading_the_files(
    spark, warehouse, monkeypatch, turns
):
    first_batch = [
        ("a", 3, 1, "a"),
        ("b", 2, 1, "b"),
        ("c", 2, 1, "0"),
        ("a", 3, 2, "a"),
        ("b", 2, 3, "b"),
        ("c", 2, 4, "c"),
    ]
    second_batch = [("b", 5, 4, "b"), ("b", 5, 5, "b")]
    table, expected_table = (
        upsert_cells(warehouse.table(name), (key(2), "f", "D", week(3), "stored"))
        for name in "te"
    )
    for target in (table, expected_table):
        load_lines(lines(spark, ("plain", 1, 5, "plain")), EVENT_LINES, target)
    load_lines(
        lines(spark, *(line for line in first_batch if line[0] == "c")),
        EVENT_LINES,
        expected_table,
    )
    for batch in (first_batch, second_batch):
        load_withdrawably(lines(spark, *batch), table)
    before = read_durations(table)
    assert before == {
        1: (14, "a"),
        2: (14, "a"),
        3: (14, "b"),
        4: (14, "b"),
        5: (14, "b"),
    }

    def roll_back(paths):
        return roll_back_files(
            table,
            spark.createDataFrame([(path,) for path in paths], "file_path string"),
        ).count

    with fail_at_commit(monkeypatch, 1):
        roll_back(turns[0])
    assert read_durations(table) == before
    assert all(map(roll_back, turns)) and not roll_back("ab")
    assert read_durations(table) == {
        1: (14, "0"),
        2: (1, "stored"),
        4: (14, "c"),
        5: (14, "plain"),
    }
    assert_same_rows(table_cells(table), collect_rows(table_cells(expected_table)))


def test_rollback_and_summary_avoid_redundant_scans(spark, warehouse):
    table = upsert_cells(
        warehouse.table("event"),
        *((key(offset), "f", "D", week(0), "0") for offset in range(100)),
    )
    lines_df = lines(
        spark, *(("ab"[offset % 2], 1, offset, "1") for offset in range(50, 150))
    )
    before = load_withdrawably(lines_df, table).newest()
    with scanned_rows(spark) as rollback_scan_counts:
        keys = roll_back_files(
            table, spark.createDataFrame([("a",)], "file_path string")
        )
    with scanned_rows(spark) as summary_scan_counts:
        outcomes = [
            row.outcome
            for row in summarise_rollback(
                before, table.newest(), keys, ["dur"]
            ).collect()
        ]
    assert [outcomes.count(outcome) for outcome in ("kept", "restored", "removed")] == [
        100,
        25,
        25,
    ]
    assert 0 < sum(rollback_scan_counts) <= 200
    assert 0 < sum(summary_scan_counts) <= 1050


@pytest.mark.parametrize("many_keys", [False, True])
def test_rollback_summary_handles_nulls_and_duplicates(spark, warehouse, many_keys):
    existing_cells = [
        (key(1), 0, "old"),
        (key(2), 9, None),
        (key(3), 0, "alone"),
        (key(4), 9, "edit"),
        (None, 0, "keyless"),
    ]
    table = upsert_cells(
        warehouse.table("event"),
        *(
            (row_key, "f", "D", week(write_week), value)
            for row_key, write_week, value in existing_cells
        ),
    )
    faulty_lines = [("a", 2, offset, "a") for offset in (1, 2, 4, 5, 6)]
    lines_df = lines(
        spark,
        *faulty_lines,
        *faulty_lines,
        ("b", 2, 4, "0"),
        ("b", 2, 6, "0"),
        (None, 1, 7, "nameless"),
    )
    lines_df = lines_df.union(
        spark.createDataFrame(
            [("a", "F", week(2), None), ("b", "F", week(2), "")], LINE_SCHEMA
        )
    )
    expected = [
        (1, "restored", 1, 13, 1, week(0), "old"),
        (2, "removed", 0, 13, 0, None, None),
        (3, "kept", 1, 0, 0, week(0), "alone"),
        (4, "kept", 14, 0, 0, week(9), "edit"),
        (5, "removed", 0, 14, 0, None, None),
        (6, "restored", 14, 0, 1, week(2), "0"),
        (7, "kept", 14, 0, 0, week(1), "nameless"),
    ]
    expected = [(plain.upper_hex(key(offset)), *rest) for offset, *rest in expected]
    with cluster_like(spark, many_keys):
        before = load_withdrawably(lines_df, table).newest()
        keys = roll_back_files(
            table, spark.createDataFrame([("a",), ("a",), (None,)], "file_path string")
        )
        summary_df = summarise_rollback(before, table.newest(), keys, ["dur"])
        assert_same_rows(
            summary_df, [*expected, (None, "kept", 1, 0, 0, week(0), "keyless")]
        )


@pytest.mark.parametrize("commits_before_stop", range(4))
def test_archiving_resumes_after_failure_at_any_commit(
    spark, warehouse, monkeypatch, commits_before_stop
):
    recent_key = key(1, START_MS + 1)
    malformed_key = b"\x00\x01?"
    live = upsert_cells(
        warehouse.table("live"),
        *(
            (row_key, "f", "D", week(9), "1")
            for row_key in (key(1), recent_key, malformed_key)
        ),
    )
    load_lines(lines(spark, ("a", 1, 1, "2"), ("a", 1, 2, "2")), EVENT_LINES, live)
    archive = warehouse.table("archive")
    collection = update_collection(live, MAPPING, warehouse.table("docs"))
    cells = collect_rows(table_cells(live))
    cutoff = instant(START_MS) + timedelta(microseconds=1)
    with fail_at_commit(monkeypatch, commits_before_stop):
        archive_operations([(live, archive)], collection, cutoff)
    assert_same_rows(table_cells(live).union(table_cells(archive)).distinct(), cells)

    archive_operations([(live, archive)], collection, cutoff)
    assert_same_rows(table_cells(live).union(table_cells(archive)), cells)
    assert_same_rows(
        row_inventory(archive), [(key(1), 14, week(9)), (key(2), 14, week(1))]
    )
    assert_same_rows(
        collection.read().select("row_key"), [(recent_key,), (malformed_key,)]
    )
    snapshot_numbers = [table.newest().number for table in (live, archive, collection)]
    archive_operations([(live, archive)], collection, cutoff)
    assert [
        table.newest().number for table in (live, archive, collection)
    ] == snapshot_numbers


def test_collection_applies_loads_and_changes_incrementally(
    spark, warehouse, monkeypatch
):
    date_cells = [
        (key(1), "f", "dated", week(0), "March 5, 2024"),
        (key(2), "f", "dated", week(0), "soon"),
    ]
    table = upsert_cells(
        warehouse.table("event"), *date_cells, (key(3), "f", "D", week(9), "3")
    )
    collection = update_collection(table, MAPPING, warehouse.table("docs"))
    load_lines(
        lines(spark, ("a", 1, 1, "5"), ("a", 1, 3, "5"), ("a", 1, 4, "5")),
        EVENT_LINES,
        table,
    )
    with monkeypatch.context() as patch:
        patch.delattr(documents, "rebuild_collection")
        update_collection(table, MAPPING, collection)
        apply_changes(
            spark.createDataFrame(
                [(1, week(2), key(4), "delete_row", *[None] * 3)], CHANGE_SCHEMA
            ),
            table,
        )
        for _ in range(2):
            update_collection(table, MAPPING, collection)
    expected = [(1, 5, "2024-03-05T00:00:00.000Z"), (2, None, None), (3, 3, None)]
    expected = [(plain.upper_hex(key(offset)), *fields) for offset, *fields in expected]
    assert_same_rows(read_live_documents(collection), expected)
    assert_same_rows(
        collection.versions().groupBy("segment_no").count(), [(0, 3), (1, 3), (2, 1)]
    )
    assert_same_rows(
        read_live_documents(update_collection(table.compact(), MAPPING, collection)),
        expected,
    )


def test_indexing_large_load_shuffles_only_rows_with_overlapping_keys(
    spark, warehouse, monkeypatch
):
    table = upsert_cells(warehouse.table("event"), (key(1), "f", "D", week(9), "9"))
    load_lines(lines(spark, ("a", 3, 2, "3"), ("a", 1, 3, "1")), EVENT_LINES, table)
    collection = update_collection(table, MAPPING, warehouse.table("docs"))
    load_lines(
        lines(spark, *(("b", 2, offset, "2") for offset in range(2000))),
        EVENT_LINES,
        table,
    )
    original_stage = Table.stage
    shuffled_row_counts = []

    def stage_and_count_shuffle(target, rows, kind, staging=None, ranged=False):
        shuffled_row_counts.append(
            count_shuffled_rows(rows if ranged else rows.repartitionByRange(*kind.keys))
        )
        return original_stage(target, rows, kind, staging, ranged)

    monkeypatch.setattr(Table, "stage", stage_and_count_shuffle)
    update_collection(table, MAPPING, collection)
    assert_same_rows(
        read_live_documents(collection).groupBy("duration").count(),
        [(2, 1998), (3, 1), (9, 1)],
    )
    assert len(shuffled_row_counts) == 1 and shuffled_row_counts[0] < 100


@pytest.mark.parametrize("bulk_share, many_keys", [(0, False), (0, True), (1, False)])
def test_loads_of_any_size_update_only_affected_documents(
    spark, warehouse, monkeypatch, bulk_share, many_keys
):
    monkeypatch.setattr(documents, "MIN_BULK_SHARE", bulk_share)
    edits = [(key(offset), "f", "D", week(9), "9") for offset in (2, 3)]
    table = upsert_cells(
        warehouse.table("event"), (key(1), "f", "dated", week(0), "2024-03-05"), *edits
    )
    load_lines(lines(spark, ("a", 4, 4, "4"), ("a", 4, 5, "4")), EVENT_LINES, table)
    collection = update_collection(table, MAPPING, warehouse.table("docs"))
    for load_week, offsets in ((2, (1, 2, 4, 6)), (1, (1, 6, 7))):
        load_lines(
            lines(
                spark, *(("b", load_week, offset, str(load_week)) for offset in offsets)
            ),
            EVENT_LINES,
            table,
        )
    with cluster_like(spark, many_keys):
        update_collection(table, MAPPING, collection)
    durations = {1: 2, 2: 9, 3: 9, 4: 4, 5: 4, 6: 2, 7: 1}
    dates = {1: "2024-03-05T00:00:00.000Z"}
    expected = [
        (plain.upper_hex(key(offset)), duration, dates.get(offset))
        for offset, duration in durations.items()
    ]
    assert_same_rows(read_live_documents(collection), expected)
    assert_same_rows(
        collection.versions().groupBy("segment_no").count(), [(0, 5), (1, 5)]
    )
