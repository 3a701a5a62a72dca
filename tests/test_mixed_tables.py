"""Tests that a table mixing loaded rows and individual cells reads the same as a cell-only table."""

import pytest

from saltwing.layout import Layout
from saltwing.operators.cells import CELL_KEY, Field, event_field, wide_event_rows
from saltwing.operators.changes import apply_changes
from saltwing.operators.contents import cell_history, table_cells, table_rows
from saltwing.operators.diagnostics import decode_diagnostics
from saltwing.operators.documents import stored_documents
from saltwing.operators.events import event_bursts, exceedance_rates, graded_events
from saltwing.operators.lines import EVENT_LINES
from saltwing.operators.loading import load_lines
from saltwing.operators.rekeying import migrate_text_keys
from saltwing.operators.scans import Scan, scan_cells
from saltwing.schema import CHANGE_SCHEMA, LINE_SCHEMA
from saltwing.sources.exports import read_export, open_store_table
from saltwing.sources.kinds import CELLS, EVENT_ROWS
from saltwing.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.build import START_MS, make_event_line, week
from tests.support.compare import assert_same_rows, collect_rows, count_shuffled_rows

READERS = {
    "rows": lambda table: table.read().select(
        *CELL_KEY, "region", "written_at", "cell_value"
    ),
    "cells": table_cells,
    "scan": lambda table: scan_cells(table, Scan(b"\x00\x14", b"\x00\x46", "312")),
    "counts": table_rows,
    "fields": lambda table: table_rows(
        table, [event_field("dur", "int"), Field("grade", "X", family="m")]
    ),
    "documents": stored_documents,
    "foreign documents": lambda table: stored_documents(
        table, [Field("dated", "dated")]
    ),
}


@pytest.fixture(scope="module")
def mixed_and_plain(spark, awkward):
    """Return two event store tables after the same load and migration, one loaded as rows and one as cells."""
    lines_df = read_export(spark, awkward, "event_lines")
    legacy_df = read_export(spark, awkward, "legacy_store")
    mixed_table = load_lines(
        lines_df, EVENT_LINES, open_store_table(spark, awkward, "event_store")
    )
    loaded_cells_df = table_cells(
        load_lines(
            lines_df, EVENT_LINES, Warehouse.fresh(spark).table("event").create()
        )
    )
    cell_table = open_store_table(spark, awkward, "event_store").upsert(
        loaded_cells_df, CELLS
    )
    for table in (mixed_table, cell_table):
        migrate_text_keys(legacy_df, table)
    return mixed_table, cell_table


@pytest.fixture
def table(warehouse):
    return warehouse.table("event").create()


def load(table, load_week, offset, duration):
    lines = [
        ("a.tsv", "F", week(load_week), make_event_line(offset=offset, dur=duration))
    ]
    load_lines(
        table.spark.createDataFrame(lines, LINE_SCHEMA).coalesce(1), EVENT_LINES, table
    )


def apply_test_changes(table, *changes):
    rows = [
        (
            seq,
            week(0),
            plain.row_key("F", "A1", START_MS, "7", offset),
            change_type,
            "f",
            "D",
            value,
        )
        for seq, offset, change_type, value in changes
    ]
    apply_changes(table.spark.createDataFrame(rows, CHANGE_SCHEMA).coalesce(1), table)


def read_durations(table):
    """Return a mapping from each row's offset to its (cell count, duration)."""
    rows = table_rows(table, [event_field("dur")]).collect()
    return {plain.parse_row_key(row.row_key)[-1]: (row.cells, row.dur) for row in rows}


@pytest.mark.parametrize("name", READERS)
def test_mixed_table_reads_match_cell_only_table(mixed_and_plain, name):
    mixed_table, cell_table = mixed_and_plain
    expected = collect_rows(READERS[name](cell_table))
    assert mixed_table.newest().is_mixed and expected
    assert_same_rows(READERS[name](mixed_table), expected)


def test_changes_apply_to_loaded_rows_and_persist_after_reload(table):
    for offset in (1, 2, 3):
        load(table, 1, offset, "5")
    apply_test_changes(table, (1, 1, "put", "6"), (2, 2, "delete_row", None))
    load(table, 1, 1, "5")
    assert read_durations(table) == {1: (14, "6"), 3: (14, "5")}
    assert read_durations(table.compact()) == {1: (14, "6"), 3: (14, "5")}
    assert (
        table.newest().only(EVENT_ROWS).versions().count() == 1
        and table.versions().count() == 28
    )


def test_replayed_delete_does_not_remove_row_loaded_later(table):
    apply_test_changes(table, (1, 1, "delete_row", None))
    load(table, 1, 1, "5")
    apply_test_changes(table, (1, 1, "delete_row", None), (2, 1, "delete_cell", None))
    assert read_durations(table) == {1: (13, None)}
    load(table, 2, 1, "7")
    assert read_durations(table) == {1: (14, "7")}


def test_compaction_keeps_rows_and_cells_in_separate_segments(table):
    for offset in (1, 2):
        load(table, 1, offset, "5")
        apply_test_changes(table, (offset, offset, "delete_cell", None))
    assert read_durations(table) == read_durations(table.compact())
    assert sorted(segment.kind_name for segment in table.newest().segments) == [
        CELLS.name,
        EVENT_ROWS.name,
    ]
    assert read_durations(table) == {1: (13, None), 2: (13, None)}


def test_read_after_small_load_does_not_shuffle_unaffected_cells(spark, table):
    cells_df = spark.range(30_000).selectExpr(
        "binary(sha1(string(id))) row_key",
        "'f' family",
        "'D' qualifier",
        "timestamp(0) written_at",
        "'1' cell_value",
    )
    table.upsert(cells_df, CELLS)
    apply_test_changes(table, (1, 1, "put", "6"))
    load(table, 1, 1, "5")
    assert table.read().count() == 30_014 and count_shuffled_rows(table.read()) < 100


def test_reports_use_table_column_family(spark, warehouse, awkward):
    lines_df = read_export(spark, awkward, "event_lines")
    default_table, custom_table = (
        load_lines(
            lines_df, EVENT_LINES, warehouse.table(family).create(Layout(family=family))
        )
        for family in "fg"
    )
    cell_table = (
        warehouse.table("cells")
        .create(custom_table.layout)
        .upsert(table_cells(custom_table), CELLS)
    )
    for report in (
        graded_events,
        exceedance_rates,
        event_bursts,
        decode_diagnostics,
        wide_event_rows,
    ):
        expected = collect_rows(report(table_cells(default_table)))
        assert expected
        for cells_df in (table_cells(custom_table), cell_history(cell_table)):
            assert_same_rows(report(cells_df), expected)
