"""Tests that streams produce the same tables regardless of arrival order or where a micro-batch fails."""

import os
import time
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from saltwing.operators.documents import (
    EVENT_MAPPING,
    read_live_documents,
    load_and_index,
    mapped_fields,
)
from saltwing.operators.loading import quarantine
from saltwing.schema import CELL_SCHEMA, SERIES_KEYS
from saltwing.sources.kinds import CELLS
from saltwing.sources.landing import stream_changes, stream_lines, stream_text_lines
from saltwing.sources.tables import Table
from saltwing.streaming import boards
from saltwing.streaming.index import Facets, follow_changes, stream_load_and_index
from saltwing.streaming.loads import read_series_chunks, follow_events, follow_series
from saltwing.streaming.replay import Replay
from saltwing.streaming.runner import (
    STATE_SETTINGS,
    StreamConfig,
    get_state_partition_count,
)
from tests.support.build import (
    START_MS,
    make_event_line,
    make_series_line,
    week,
    write_export,
)
from tests.support.compare import assert_same_rows, collect_rows, count_shuffled_rows


@pytest.fixture
def run(tmp_path):
    return StreamConfig(str(tmp_path / "progress"))


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


def write_landing_file(landing_dir, rows, export_name="event_lines"):
    write_export(
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet", export_name, rows
    )


def write_landing_lines(landing_dir, load_week, *lines):
    write_landing_file(
        landing_dir, [("a.tsv", "F", week(load_week), line) for line in lines]
    )


@contextmanager
def crash_after_publishing_to(table):
    """Fail the micro-batch after it publishes to `table` but before its checkpoint commit, so Spark retries it."""
    original_publish = Table.publish

    def publish_and_crash(target, segment, kind, step):
        original_publish(target, segment, kind, step)
        if step and target.path == table.path:
            raise RuntimeError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Table, "publish", publish_and_crash)
        yield


@pytest.mark.parametrize("crash_in_quarantine", [True, False])
def test_event_batch_retry_is_idempotent(
    spark, warehouse, landing, run, crash_in_quarantine
):
    lines = stream_lines(spark, str(landing))
    table = warehouse.table("event").create()
    write_landing_lines(
        landing, 2, make_event_line(dur="5"), make_event_line(dur="5"), "short"
    )
    with crash_after_publishing_to(quarantine(table) if crash_in_quarantine else table):
        follow_events(lines, table, run).awaitTermination()
    write_landing_lines(landing, 1, make_event_line(dur="9"))
    write_landing_lines(landing, 2, make_event_line(dur="4"))
    follow_events(lines, table, run).awaitTermination()
    assert_same_rows(
        table.read().select("loaded_at", "dur", "lines"), [(week(2), "5", 4)]
    )
    assert_same_rows(
        quarantine(table).versions().select("line", "copies"), [("short", 1)]
    )


@pytest.mark.parametrize("source", ["text", "lines", "changes"])
def test_year_old_file_is_ingested_after_restart(
    spark, warehouse, landing, run, source
):
    table = warehouse.table("event").create()
    collection = warehouse.table("docs")
    landing_dir = str(landing)
    for i, age_days in enumerate([0, 365, 8, 0]):
        path = landing / str(i)
        if source == "text":
            path.write_text(make_event_line(offset=i))
        elif source == "lines":
            write_export(
                path,
                "event_lines",
                [("a.tsv", "F", week(1), make_event_line(offset=i))],
            )
        else:
            write_export(
                path, "event_changes", [(i, week(1), bytes([i]), "put", "f", "D", "1")]
            )
        os.utime(path, (time.time() - age_days * 86_400,) * 2)
        if source == "changes":
            changes = stream_changes(spark, landing_dir)
            follow_changes(
                changes, table, mapped_fields("duration"), collection, run
            ).awaitTermination()
        else:
            lines = (
                stream_text_lines(spark, landing_dir, "F")
                if source == "text"
                else stream_lines(spark, landing_dir)
            )
            follow_events(lines, table, run).awaitTermination()
    assert (collection if source == "changes" else table).versions().count() == 4


def test_multi_file_export_is_replayed_in_place_across_restart(spark, tmp_path):
    for i, name in enumerate(
        ["a b.parquet", "c,{d}.parquet", "e.parquet", "f.parquet"]
    ):
        rows = [("a.tsv", "F", week(1), make_event_line(offset=i))]
        write_export(tmp_path / "event_lines.parquet" / name, "event_lines", rows)
    paths_per_batch = []

    def record_file_paths(lines, stream_config):
        paths_df = lines.select("_metadata.file_path")
        return stream_config.each_batch(
            paths_df,
            lambda batch_df, step: paths_per_batch.append(
                [row[0] for row in batch_df.collect()]
            ),
        )

    Replay(spark, str(tmp_path), "event_lines").run(record_file_paths)
    assert list(map(len, paths_per_batch)) == [2, 2] and all(
        str(tmp_path) in path for path in sum(paths_per_batch, [])
    )


def test_late_file_merges_only_affected_series(spark, warehouse, landing, run):
    lines = stream_lines(spark, str(landing))
    table = warehouse.table("param")
    merged_table = warehouse.table("merged")
    start_times = [START_MS + day * 86_400_000 for day in range(300)]
    for offset, batch_start_times in ((0, start_times), (9, start_times[::299])):
        write_landing_lines(
            landing,
            1,
            *(
                make_series_line([offset], [1], start_ms)
                for start_ms in batch_start_times
            ),
        )
        follow_series(lines, table, merged_table, run).awaitTermination()
    assert_same_rows(
        merged_table.versions().groupBy("segment_no", "chunks").count(),
        [(0, 1, 300), (1, 2, 2)],
    )
    assert (
        count_shuffled_rows(
            read_series_chunks(
                merged_table.versions().where("segment_no = 1").select(*SERIES_KEYS),
                table,
            )
        )
        < 20
    )


def test_crash_between_publishing_and_indexing_loses_no_documents(
    spark, warehouse, landing, run
):
    lines = stream_lines(spark, str(landing))
    table = warehouse.table("event")
    collection = warehouse.table("docs")
    write_landing_lines(
        landing, 2, make_event_line(dur="5"), make_event_line(offset=2), "short"
    )
    with crash_after_publishing_to(table):
        stream_load_and_index(
            lines, table, EVENT_MAPPING, collection, run
        ).awaitTermination()
    assert table.read().count() == 2 and collection.read().isEmpty()
    write_landing_lines(landing, 1, make_event_line(dur="9"), make_event_line(offset=3))
    stream_load_and_index(
        lines, table, EVENT_MAPPING, collection, run
    ).awaitTermination()
    bulk_collection = load_and_index(
        spark.read.parquet(str(landing)),
        warehouse.table("bulk"),
        warehouse.table("bulk_docs"),
    )
    assert_same_rows(
        read_live_documents(collection),
        collect_rows(read_live_documents(bulk_collection)),
    )
    assert collection.read().count() == 3 and quarantine(table).versions().count() == 1


def test_newer_chunk_version_replaces_points_in_merged_series(
    spark, warehouse, landing, run
):
    lines = stream_lines(spark, str(landing))
    table = warehouse.table("param")
    merged_table = warehouse.table("merged")
    write_landing_lines(
        landing,
        1,
        make_series_line([0, 10, 20], [1, 2, 3]),
        make_series_line([30], [4]),
    )
    follow_series(lines, table, merged_table, run).awaitTermination()
    write_landing_lines(landing, 2, make_series_line([0, 40], [7, 8]))
    with crash_after_publishing_to(table):
        follow_series(lines, table, merged_table, run).awaitTermination()
    write_landing_lines(landing, 3, "nothing to accept")
    follow_series(lines, table, merged_table, run).awaitTermination()
    assert_same_rows(
        merged_table.read().select("chunks", "offsets", "readings"),
        [(2, [0, 30, 40], [7.0, 4.0, 8.0])],
    )


@pytest.mark.parametrize("crashing", ["facets", "docs"])
def test_index_and_facets_stay_consistent_after_late_changes_and_retries(
    spark, warehouse, landing, run, crashing
):
    initial_values = {"ET": "OLD", "X": "1"}
    cells = [
        (key, "f", qualifier, week(0), text)
        for key in (b"a", b"b")
        for qualifier, text in initial_values.items()
    ]
    table = (
        warehouse.table("event")
        .create()
        .upsert(spark.createDataFrame(cells, CELL_SCHEMA), CELLS)
    )
    collection = warehouse.table("docs")
    facets = Facets(warehouse.table("facets"), ["event_type"])

    def ingest_changes(*changes):
        write_landing_file(
            landing,
            [
                (seq, week(1), key, change_type, "f", "ET", text)
                for seq, key, change_type, text in changes
            ],
            "event_changes",
        )
        mapping = mapped_fields("event_type", "exceedence")
        follow_changes(
            stream_changes(spark, str(landing)), table, mapping, collection, run, facets
        ).awaitTermination()

    with crash_after_publishing_to(warehouse.table(crashing)):
        ingest_changes((5, b"a", "delete_row", None), (6, b"b", "put", "NEW"))
    ingest_changes(
        (4, b"a", "put", "LATE"), (3, b"b", "put", "LATE"), (7, b"c", "put", "NEW")
    )
    assert_same_rows(
        read_live_documents(collection), [("62", "NEW", 1), ("63", "NEW", None)]
    )
    assert_same_rows(facets.table.read(), [("event_type", "NEW", 2)])


def test_state_is_recovered_after_batch_retry(spark, warehouse, landing, run):
    lines = stream_lines(spark, str(landing))
    hourly_table = warehouse.table("hours")
    write_landing_lines(
        landing, 1, make_event_line(offset=1), make_event_line(offset=2, exceedance="3")
    )
    with crash_after_publishing_to(hourly_table):
        boards.follow_hourly_exceedances(lines, hourly_table, run).awaitTermination()
    write_landing_lines(
        landing,
        2,
        make_event_line(offset=1, exceedance="1"),
        make_event_line(offset=2),
        make_event_line(offset=3),
    )
    boards.follow_hourly_exceedances(lines, hourly_table, run).awaitTermination()
    assert_same_rows(hourly_table.read(), [("F", START_MS, 3, 2)])
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_aircraft_status_retains_only_latest_operation(spark, warehouse, landing, run):
    lines = stream_lines(spark, str(landing))
    status_table = warehouse.table("status")
    write_landing_lines(
        landing,
        1,
        *(make_event_line(offset=n) for n in range(5)),
        make_event_line(sn="B"),
    )
    boards.follow_aircraft_status(lines, status_table, run).awaitTermination()
    write_landing_lines(
        landing,
        2,
        make_event_line(START_MS + 5, 9, eid="last"),
        make_event_line(START_MS + 5, 1),
    )
    with crash_after_publishing_to(status_table):
        boards.follow_aircraft_status(lines, status_table, run).awaitTermination()
    write_landing_lines(
        landing, 3, make_event_line(START_MS + 5, 1), make_event_line(START_MS + 5, 2)
    )
    boards.follow_aircraft_status(lines, status_table, run).awaitTermination()
    status_df = status_table.read().select(
        "sn", "eid", "operation_events", "last_loaded_at"
    )
    assert_same_rows(status_df, [("A1", "last", 3, week(3)), ("B", "7", 1, week(1))])
    state_table = status_table.companion(
        "newest_events", boards.LATEST_OPERATION_EVENTS
    )
    assert (
        state_table.versions().where("sn = 'B'").count() == 1
        and not state_table.unused_folders()
    )
    assert state_table.read().count() == state_table.compact().versions().count() == 4


def test_running_status_query_keeps_latest_operation_after_late_file(
    spark, warehouse, landing, run
):
    status_table = warehouse.table("status")
    write_landing_lines(landing, 1, make_event_line(START_MS + 5, eid="new"))
    interval_config = StreamConfig(run.progress, "100 milliseconds")
    query = boards.follow_aircraft_status(
        stream_lines(spark, str(landing)), status_table, interval_config
    )
    try:
        query.processAllAvailable()
        write_export(
            landing.parent / "late.parquet",
            "event_lines",
            [("b", "F", week(9), make_event_line(offset=9999))],
        )
        (landing.parent / "late.parquet").rename(landing / "late.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    status_df = status_table.read().select(
        "optime_ms", "eid", "operation_events", "last_loaded_at"
    )
    assert_same_rows(status_df, [(START_MS + 5, "new", 1, week(9))])


@pytest.mark.parametrize(
    "master, cores, partitions",
    [("local[8]", 8, 8), ("yarn", 2, 200), ("yarn", 4000, 4000)],
)
def test_state_partition_count_scales_with_cores(master, cores, partitions):
    context = SimpleNamespace(master=master, defaultParallelism=cores)
    assert (
        get_state_partition_count(SimpleNamespace(sparkContext=context)) == partitions
    )
