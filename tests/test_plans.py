"""Tests that jobs avoid unnecessary scans and shuffles and preserve explicit session settings."""

import re

import pytest
from pyspark.sql import functions as F

from saltwing import session
from saltwing.operators.backlog import filter_lines_for_loads, list_loads
from saltwing.operators.cells import bundle_cells
from saltwing.operators.contents import table_rows
from saltwing.operators.documents import stored_documents
from saltwing.operators.lines import EVENT_LINES, event_rows, judge_event_lines
from saltwing.operators.loading import load_lines
from saltwing.sources import key_sets
from saltwing.sources.exports import read_export
from saltwing.sources.key_sets import KeySet, broadcast_if_small
from saltwing.sources.workspace import saved_by
from tests.support.compare import get_executed_plan


def get_scanned_columns(df):
    """Return the names of all columns read by scans in the executed plan."""
    return set(
        re.findall(
            r"(\w+):",
            ",".join(re.findall("ReadSchema: struct<(.*)>", get_executed_plan(df))),
        )
    )


def test_backlog_batch_pushes_down_time_range_filter(spark, sample):
    lines = read_export(spark, sample, "event_lines")
    plan = get_executed_plan(
        filter_lines_for_loads(
            KeySet(list_loads(lines).orderBy("loaded_at").limit(9)), lines
        )
    )
    assert (
        "GreaterThanOrEqual(loaded_at" in plan and "LessThanOrEqual(loaded_at" in plan
    )


def test_event_rows_avoid_python_udfs_and_aggregate_before_shuffle(spark, sample):
    post_shuffle, pre_shuffle = get_executed_plan(
        event_rows(judge_event_lines(read_export(spark, sample, "event_lines")))
    ).split("Exchange")
    assert "partial_max" in pre_shuffle and "Python" not in post_shuffle + pre_shuffle


def test_indexing_avoids_shuffle_and_row_count_scans_only_keys(
    spark, warehouse, awkward
):
    lines = read_export(spark, awkward, "event_lines")
    table = warehouse.table("event").create()
    load_lines(lines, EVENT_LINES, table)
    assert "Exchange" not in get_executed_plan(stored_documents(table))
    row_count = table.read().count()
    load_lines(lines, EVENT_LINES, table)
    assert (
        get_scanned_columns(table_rows(table)) == {"row_key"}
        and table_rows(table).count() == row_count
    )


def test_bundles_stay_small_for_key_with_many_qualifiers_and_versions(spark):
    cells = spark.range(3000).selectExpr(
        "X'01' row_key",
        "'f' family",
        "if(id < 1000, string(id), 'D') qualifier",
        "timestamp(id) written_at",
    )
    bundles = bundle_cells(cells.withColumn("cell_value", F.lit("x")))
    assert tuple(bundles.agg(F.count("*"), F.max(F.size("cells"))).first()) == (1001, 1)


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("text_length, is_broadcast", [(10, True), (1000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(
    spark, monkeypatch, text_length, is_broadcast
):
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", 1000)
    lookup_df = spark.range(5).withColumn("text", F.repeat(F.lit("x"), text_length))
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(spark.range(99).join(broadcast_if_small(lookup_df), "id"))
    ) == is_broadcast


def test_saving_by_column_preserves_parallelism_and_session_config(spark):
    new_session = spark.newSession()
    new_session.conf.set(session.SHUFFLE_PARTITIONS, "77")
    original_conf = new_session.conf.getAll
    with saved_by(
        new_session.range(90, numPartitions=9).withColumn("rest", F.col("id") % 2),
        "rest",
    ) as saved_df:
        assert saved_df.where("rest = 1").rdd.glom().map(len).collect() == [5] * 9
        assert saved_df.sparkSession.conf.get(session.SHUFFLE_PARTITIONS) == "77"
        assert new_session.conf.getAll == original_conf


def test_tuning_scales_with_input_size_and_preserves_explicit_settings(
    spark, tmp_path, monkeypatch
):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "77")
    (tmp_path / "input").write_bytes(bytes(5000))
    session.tune_session(new_session, str(tmp_path))
    assert new_session.conf.get("spark.sql.files.openCostInBytes") == "512k"
    assert new_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "77"
    assert new_session.conf.get(session.INITIAL_PARTITIONS, None) is None
    monkeypatch.setattr(session, "INPUT_BYTES_PER_PARTITION", 100)
    session.tune_session(new_session, str(tmp_path))
    assert new_session.conf.get(session.INITIAL_PARTITIONS) == "50"
