"""Tests that tables publish atomically, apply write steps idempotently and retain data that readers still use."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from saltwing.layout import Layout
from saltwing.operators.counts import count_catalog_tables, count_tables
from saltwing.operators.load_reports import summarise_row_merge
from saltwing.schema import SERIES_ROW_SCHEMA, TABLE_SPEC_SCHEMA
from saltwing.session import default_settings
from saltwing.sources.exports import ordinary_tables
from saltwing.sources.kinds import CELLS, SERIES_ROWS, RowKind
from saltwing.sources.snapshots import WriteStep
from saltwing.sources.workspace import new_scratch_dir, get_shared_dir
from tests.support.build import week
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    count_shuffled_bytes,
    count_shuffled_rows,
)

SCORES = RowKind(
    "scores",
    "name string, rank int, note string, hits bigint",
    keys=["name"],
    precedence=["rank"],
    totals={"hits": "sum"},
    live="note <> ''",
)


def scores(spark, *rows):
    return spark.createDataFrame(list(rows), SCORES.schema).coalesce(1)


@pytest.fixture
def table(spark, warehouse):
    return (
        warehouse.table("ns:scores")
        .create()
        .upsert(scores(spark, ("a", 5, "first", 1)), SCORES)
    )


def test_upsert_resolves_conflicts_by_precedence_then_publish_order(spark, table):
    table.upsert(scores(spark, ("a", 5, "tie", 2), ("b", 1, "new", 1)), SCORES)
    table.upsert(scores(spark, ("a", 4, "stale", 4), ("b", 2, "", 1)), SCORES)
    assert_same_rows(table.read(), [("a", 5, "tie", 7)])
    assert_same_rows(table.compact().versions(), [("a", 5, "tie", 7, 0)])


def test_staged_rows_are_invisible_until_published(spark, table):
    segment = table.stage(scores(spark, ("b", 1, "staged", 1)), SCORES)
    assert table.read().count() == 1
    assert len(table.unused_folders()) == 1
    table.publish(segment, SCORES)
    assert table.read().count() == 2
    assert table.unused_folders() == []


def test_failed_write_publishes_nothing(spark, table):
    failing_df = scores(spark, ("b", 1, "x", 1)).withColumn(
        "note", F.raise_error("lost executor")
    )
    for write in (table.upsert, table.switch_to):
        with pytest.raises(PySparkException):
            write(failing_df, SCORES)
    assert_same_rows(table.read(), [("a", 5, "first", 1)])


def test_reader_keeps_snapshot_after_overwrite(spark, table):
    snapshot_df = table.read()
    table.switch_to(scores(spark, ("b", 1, "other", 1)), SCORES)
    assert_same_rows(snapshot_df, [("a", 5, "first", 1)])
    assert_same_rows(table.read(), [("b", 1, "other", 1)])


def test_compaction_does_not_overwrite_concurrent_publish(
    spark, warehouse, table, monkeypatch
):
    original_stage = table.stage

    def stage_with_concurrent_publish(*args, **kwargs):
        warehouse.table("ns:scores").upsert(
            scores(spark, ("b", 1, "meanwhile", 1)), SCORES
        )
        return original_stage(*args, **kwargs)

    monkeypatch.setattr(table, "stage", stage_with_concurrent_publish)
    with pytest.raises(FileExistsError):
        table.compact()
    assert table.read().count() == 2


def test_write_step_is_idempotent_per_writer(spark, table):
    for step in [
        WriteStep("x", 0),
        WriteStep("x", 0),
        WriteStep("y", 0),
        WriteStep("x", 1),
        WriteStep("x", 0),
    ]:
        table.upsert(scores(spark, ("a", 5, "again", 10)), SCORES, step)
    assert (
        table.compact()
        .upsert(scores(spark, ("a", 5, "again", 10)), SCORES, WriteStep("x", 1))
        .read()
        .first()
        .hits
        == 31
    )


def test_read_after_small_upserts_does_not_shuffle_large_segment(spark, table):
    bulk_df = spark.range(30_000).selectExpr(
        "concat('bulk ', id) name", "1 rank", "sha1(string(id)) note", "1 hits"
    )
    table.upsert(bulk_df, SCORES)
    for i in range(7):
        table.upsert(
            scores(spark, ("a", 5, f"turn {i}", 1), (f"bulk {i}", 1, "", 0)), SCORES
        )
    assert table.read().count() == 29_994 and count_shuffled_rows(table.read()) < 100
    assert_same_rows(table.read(F.col("name") == "a"), [("a", 5, "turn 6", 8)])


def test_similar_sized_loads_shuffle_only_overlapping_rows(spark, warehouse):
    table = warehouse.table("ns:weekly").create()
    for start_id in (0, 4990, 9980):
        batch_df = spark.range(start_id, start_id + 5000).selectExpr(
            "string(id) name", "1 rank", "1 hits"
        )
        table.upsert(
            batch_df.withColumn(
                "note", F.expr(f"concat('{start_id} ', repeat(sha1(name), 25))")
            ),
            SCORES,
        )
    counts_by_load = (
        table.read().groupBy(F.substring_index("note", " ", 1), "hits").count()
    )
    assert_same_rows(
        counts_by_load,
        [
            ("0", 1, 4990),
            ("4990", 2, 10),
            ("4990", 1, 4980),
            ("9980", 2, 10),
            ("9980", 1, 4990),
        ],
    )
    assert (
        count_shuffled_bytes(table.read())
        < count_shuffled_bytes(table.versions().repartition("name")) / 10
    )


def test_many_publishes_retain_all_versions_and_latest_merge_outcomes(spark, warehouse):
    table = warehouse.table("param").create(Layout(1, 1))

    def publish(**week_by_key):
        rows = [
            (key.encode(), week(week_number), "", "", "", b"", b"", b"")
            for key, week_number in week_by_key.items()
        ]
        return table.upsert(
            spark.createDataFrame(rows, SERIES_ROW_SCHEMA), SERIES_ROWS, ranged=True
        ).newest()

    for week_number in range(39):
        before = publish(again=week_number, **{f"once{week_number}": week_number})
    after = publish(again=38, once7=6, new=0)
    assert_same_rows(
        table.versions().groupBy("segment_no").count(),
        [*((n, 2) for n in range(39)), (39, 3)],
    )
    assert get_executed_plan(table.versions()).count("FileScan") == 1
    outcomes = (
        summarise_row_merge(before, after, ["written_at"]).groupBy("outcome").count()
    )
    assert_same_rows(
        outcomes, [("inserted", 1), ("replaced", 1), ("stale", 1), ("kept", 38)]
    )


def test_table_preserves_layout_and_row_kind(spark, table):
    with pytest.raises(FileExistsError):
        table.create(Layout(2, 2))
    with pytest.raises(ValueError, match="holds scores"):
        table.upsert(spark.createDataFrame([], CELLS.schema), CELLS)
    assert table.ensure(Layout(2, 2), CELLS).layout == Layout() and table.kind == SCORES


def test_table_names_cannot_escape_warehouse_root(spark, warehouse):
    names = ["a:b", "A:B", "a:b:c", "b", ":", "..:..", "../x", "a b/*ü%[1]", "_hidden"]
    for name in names:
        table = (
            warehouse.table(name)
            .create()
            .upsert(scores(spark, (name, 1, "x", 1)), SCORES)
        )
        assert Path(table.path).resolve().is_relative_to(warehouse.root)
    assert {
        name: table.read().first().name for name, table in warehouse.tables().items()
    } == dict(zip(names, names))
    assert sorted(warehouse.tables("a")) == ["b", "b:c"]


def test_corrupt_file_raises_instead_of_returning_partial_count(
    spark, warehouse, table, tmp_path
):
    # Write a deliberately corrupt file.
    (tmp_path / "broken.parquet").write_bytes(b"not a Parquet file")
    warehouse.table("ns:broken").create().attach(
        str(tmp_path / "broken.parquet"), CELLS
    )
    ignore_corrupt_files = default_settings(
        spark, {"spark.sql.files.ignoreCorruptFiles": "true"}
    )
    with ignore_corrupt_files, pytest.raises(Exception, match="broken.parquet"):
        count_tables(warehouse.tables()).collect()


def test_catalog_counts_support_any_schema_and_temp_database_is_dropped(
    spark, tmp_path
):
    rows = [("", float("nan"), []), (None, None, None), (None, None, None)]
    edge_case_df = spark.createDataFrame(
        rows, "`a.b` string, `c``d` double, list array<int>"
    )
    edge_case_df.write.parquet(str(tmp_path / "odd.parquet"))
    edge_case_df.limit(0).write.parquet(str(tmp_path / "none.parquet"))
    with ordinary_tables(spark, str(tmp_path)) as database:
        counts = count_catalog_tables(spark, database)
    assert_same_rows(counts, [("odd", 3, 3, 3), ("none", 0, 3, 0)])
    assert not spark.catalog.databaseExists(database)


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    assert new_scratch_dir(spark, "x").startswith(
        get_shared_dir(spark)
    ) and new_scratch_dir(spark, "x") != new_scratch_dir(spark, "x")


def test_shared_dir_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))
