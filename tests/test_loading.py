"""Tests for loading text files, idempotent and interrupted loads, and the output file layout."""

import gzip
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from saltwing.layout import Layout
from saltwing.operators.backlog import BacklogPublisher
from saltwing.operators.cells import CELL_KEY, wide_event_rows
from saltwing.operators.changes import apply_changes
from saltwing.operators.contents import table_cells
from saltwing.operators.lines import EVENT_LINES, SERIES_LINES
from saltwing.operators.loading import (
    MalformedLoadError,
    load_files,
    load_lines,
    load_lines_strict,
    quarantine,
)
from saltwing.operators.rekeying import migrate_text_keys, resalt, get_cell_quarantine
from saltwing.schema import EVENT_FIELDS, LINE_SCHEMA
from saltwing.sources.exports import read_export, open_store_table
from saltwing.sources.tables import Table
from tests.support import plain
from tests.support.build import START_MS, make_event_line, make_series_line, week
from tests.support.compare import assert_same_rows, collect_rows

# All input lines in this file, including the malformed ones, are synthetic test data.
HEADER = make_event_line(optime="OPTIME")
CORRUPT_LINE = make_series_line([5], [1.0], values="aGVsbG8=")


def read_cell_versions(table):
    return table.read().select(*CELL_KEY, "written_at", "cell_value")


def test_event_files_load_with_table_salt_count(warehouse, tmp_path):
    (tmp_path / "in" / "week 2").mkdir(parents=True)
    line_with_quote = make_event_line(ldsdata='"x')
    (tmp_path / "in" / "a.tsv").write_bytes(
        f"{HEADER}\r\n{line_with_quote}".encode() + b"\xff\r\nshort\n"
    )
    (tmp_path / "in" / "week 2" / "b.tsv.gz").write_bytes(
        gzip.compress(make_event_line(offset=-5, sn="B2").encode())
    )
    table = warehouse.table("RW7:event").create(Layout(50, 20, "p"))

    load_files(
        EVENT_LINES,
        str(tmp_path / "in"),
        str(tmp_path / "staging"),
        table,
        "p",
        "RW7",
        1000,
        week(1),
    )

    keys = [
        plain.row_key("RW7", sn, START_MS, "7", offset, 1000)
        for sn, offset in [("A1", 1000), ("B2", -5)]
    ]
    expected = [
        (key, int.from_bytes(key[:2], "big") // 20, week(1), text)
        for key, text in zip(keys, ['"x�', ""])
    ]
    assert_same_rows(
        table.read().select("row_key", "region", "loaded_at", "ldsdata"), expected
    )
    assert_same_rows(table_cells(table).groupBy("family").count(), [("p", 28)])
    (reject,) = quarantine(table).read().collect()
    assert (reject.line, reject.reason) == (
        "short",
        "short_line",
    ) and reject.file_path.endswith("/in/a.tsv")


@pytest.mark.parametrize("family, salts", [("g", 100), ("f", 99)])
def test_load_rejects_mismatched_family_or_salt_count(
    warehouse, tmp_path, family, salts
):
    with pytest.raises(ValueError, match="100 salts"):
        load_files(
            EVENT_LINES,
            str(tmp_path),
            None,
            warehouse.table("event").create(),
            family,
            "RW7",
            salts,
        )


def test_strict_load_skips_corrupt_payloads_but_fails_on_malformed_lines(
    warehouse, tmp_path
):
    table = warehouse.table("param").create()
    (tmp_path / "bad.tsv").write_text(f"{make_series_line([1], [1.0])}\nshort")
    (tmp_path / "fair.tsv").write_text(
        f"{make_series_line([2], [1.0])}\n{CORRUPT_LINE}"
    )
    with pytest.raises(MalformedLoadError, match="bad.tsv"):
        load_files(
            SERIES_LINES,
            str(tmp_path / "bad.tsv"),
            None,
            table,
            "f",
            "RW7",
            100,
            strict=True,
        )
    assert table.read().isEmpty()
    load_files(
        SERIES_LINES,
        str(tmp_path / "fair.tsv"),
        None,
        table,
        "f",
        "RW7",
        100,
        strict=True,
    )
    assert_same_rows(
        table.read().select("row_key"),
        [(plain.row_key("RW7", "A1", START_MS, "175", 2),)],
    )
    assert (
        quarantine(table)
        .read()
        .where("reason = 'corrupt_payload'")
        .first()
        .file_path.endswith("fair.tsv")
    )


def test_failed_load_does_not_overwrite_successful_load(spark, warehouse):
    lines = [
        ("a", "F", week(1), make_event_line(dur="1")),
        ("b", "F", week(2), make_event_line(dur="2")),
    ]
    lines += [("c", "F", week(2), "")]
    table = warehouse.table("event").create()
    load_lines_strict(spark.createDataFrame(lines, LINE_SCHEMA), EVENT_LINES, table)
    assert_same_rows(table.read().select("dur"), [("1",)])


@pytest.mark.usefixtures("many_partitions")
def test_skewed_aircraft_is_split_into_sorted_files_within_its_region(spark, warehouse):
    lines = [
        ("a", "F", week(1), make_event_line(offset=n, sn="hot" if n < 900 else str(n)))
        for n in range(1200)
    ]
    table = load_lines(
        spark.createDataFrame(lines, LINE_SCHEMA),
        EVENT_LINES,
        warehouse.table("event").create(),
    )
    keys_by_file = {
        path: pq.read_table(path)["row_key"].to_pylist()
        for path in Path(table.path, "data").rglob("*.parquet")
    }
    for path, keys in keys_by_file.items():
        assert {
            f"region={table.layout.region_at(key)}"
            for key in keys[:: len(keys) // 2 + 1]
        } == {path.parent.name}
    keys_in_file_order = [key for keys in sorted(keys_by_file.values()) for key in keys]
    assert (
        keys_in_file_order == sorted(keys_in_file_order)
        and len(keys_in_file_order) == 1200
    )
    assert max(map(len, keys_by_file.values())) < 300


def test_pivoting_cells_reconstructs_loaded_rows(spark, warehouse, awkward):
    table = load_lines(
        read_export(spark, awkward, "event_lines"),
        EVENT_LINES,
        warehouse.table("event").create(),
    )
    pivoted_df = wide_event_rows(table_cells(table)).select("row_key", *EVENT_FIELDS)
    assert_same_rows(
        pivoted_df, collect_rows(table.read().select("row_key", *EVENT_FIELDS))
    )


@pytest.mark.parametrize(
    "line_format, export",
    [(EVENT_LINES, None), (EVENT_LINES, "event"), (SERIES_LINES, "param")],
)
def test_load_is_idempotent(spark, warehouse, awkward, line_format, export):
    table = (
        open_store_table(spark, awkward, f"{export}_store")
        if export
        else warehouse.table("event").create()
    )
    lines_df = read_export(spark, awkward, f"{line_format.name}_lines")
    first_load_df = load_lines(lines_df, line_format, table).read()
    rejects_df = quarantine(table).read()
    assert_same_rows(
        load_lines(lines_df, line_format, table).read(), collect_rows(first_load_df)
    )
    assert_same_rows(quarantine(table).read(), collect_rows(rejects_df))


@pytest.mark.parametrize("publishes_before_stop", [0, 3, 4, 5])
def test_backlog_resumes_after_interruption(
    spark, warehouse, monkeypatch, publishes_before_stop
):
    files = {
        n: [make_event_line(), make_event_line(offset=n), "", HEADER] for n in (1, 2)
    }
    rows = [
        (f"{n}.tsv", "F", week(n), line)
        for n, file_lines in files.items()
        for line in file_lines
    ]
    lines_df = spark.createDataFrame(rows, LINE_SCHEMA).coalesce(1)
    table = warehouse.table("event")
    original_publish = Table.publish
    remaining_publishes = iter(range(publishes_before_stop))

    def publish_or_interrupt(*args):
        if next(remaining_publishes, None) is None:
            raise KeyboardInterrupt
        original_publish(*args)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Table, "publish", publish_or_interrupt)
        BacklogPublisher(table).work_off(lines_df, loads_per_wave=1)
    assert table.read().count() == {0: 0, 3: 2, 4: 2, 5: 3}[publishes_before_stop]

    restarted_publisher = BacklogPublisher(warehouse.table("event"))
    restarted_publisher.work_off(lines_df)
    final_snapshot = table.newest()
    restarted_publisher.work_off(lines_df)
    assert (
        table.newest() == final_snapshot
        and len(final_snapshot.segments) == 2
        and table.unused_folders() == []
    )
    assert_same_rows(
        restarted_publisher.account(),
        [("F", week(n), 4, 1, 1, 2, 2, n) for n in (1, 2)],
    )
    assert_same_rows(
        quarantine(table).versions().select("file_path", "copies"),
        [("1.tsv", 1), ("2.tsv", 1)],
    )


def test_apply_changes_is_idempotent_and_order_independent(spark, awkward):
    changes_df = read_export(spark, awkward, "event_changes")
    columns = [*CELL_KEY, "cell_value", "seq"]
    single_batch_table = apply_changes(
        changes_df, open_store_table(spark, awkward, "event_store")
    )
    multi_batch_table = open_store_table(spark, awkward, "event_store")
    for predicate in ["seq >= 300", "seq < 100", "seq BETWEEN 50 AND 350"]:
        apply_changes(changes_df.where(predicate), multi_batch_table)
    assert_same_rows(
        multi_batch_table.read().select(columns),
        collect_rows(single_batch_table.read().select(columns)),
    )
    version_count = single_batch_table.versions().count()
    assert (
        apply_changes(changes_df, single_batch_table).versions().count()
        == version_count
    )


def test_compaction_is_idempotent(spark, awkward):
    table = open_store_table(spark, awkward, "event_store")
    before = collect_rows(read_cell_versions(table))
    assert_same_rows(read_cell_versions(table.compact().compact()), before)
    assert table.versions().count() == len(before)


def test_migration_is_idempotent_and_quarantines_unmigratable_cells(spark, awkward):
    legacy_df = read_export(spark, awkward, "legacy_store")
    table = open_store_table(spark, awkward, "event_store")
    migrate_text_keys(legacy_df, table)
    first_run_rows = collect_rows(read_cell_versions(table))
    migrate_text_keys(legacy_df, table)
    assert_same_rows(read_cell_versions(table), first_run_rows)
    salted_rows = [
        row
        for row in collect_rows(legacy_df)
        if row[0][:3].isdigit() and row[0][3:4] == b"|"
    ]
    migratable_rows = [row for row in salted_rows if plain.parse_row_key(row[0][2:])]
    assert_same_rows(
        read_cell_versions(get_cell_quarantine(table)),
        set(collect_rows(legacy_df)) - set(migratable_rows),
    )


def test_resalt_is_retryable_and_quarantines_cells_with_malformed_keys(
    spark, warehouse, awkward
):
    cells_df = read_export(spark, awkward, "event_store")
    with pytest.raises(PySparkException):
        resalt(
            cells_df.withColumn("cell_value", F.raise_error("stop")),
            warehouse.table("wider"),
            Layout(32, 8),
        )
    table = resalt(cells_df, warehouse.table("wider"), Layout(32, 8))
    with pytest.raises(FileExistsError):
        resalt(cells_df, table, Layout(32, 8))
    assert table.layout.salts == 256
    assert_same_rows(
        read_cell_versions(get_cell_quarantine(table)),
        {row for row in collect_rows(cells_df) if not plain.parse_row_key(row[0])},
    )
