"""Tests that scans return exactly the matching keys and prune unnecessary reads."""

import re
from pathlib import Path

import pytest

from saltwing.layout import Layout
from saltwing.operators.contents import lookup_rows_by_key
from saltwing.operators.documents import stored_documents
from saltwing.operators.lines import EVENT_LINES
from saltwing.operators.loading import load_lines
from saltwing.operators.lookups import serve_reads
from saltwing.operators.scans import Scan, scan_rows, scan_table
from saltwing.schema import AIRCRAFT_REQUEST_SCHEMA, KEY_REQUEST_SCHEMA, LINE_SCHEMA
from saltwing.sources import key_sets
from saltwing.sources.exports import open_store_table
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import CELLS
from saltwing.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.build import START_MS, make_event_line, week
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture(scope="module")
def table(spark, awkward):
    return open_store_table(spark, awkward, "event_store").compact()


@pytest.fixture(scope="module")
def keys(awkward):
    return sorted({cell.row_key for cell in plain.read(awkward, "event_store")})


def found(table, scan):
    return sorted(row.row_key for row in scan_rows(table, scan).collect())


@pytest.mark.parametrize(
    "start, stop, pattern",
    [
        (b"", b"", None),
        (b"", b"\x00\x00", None),
        (b"\x00\x3c", b"\x00\x50", None),
        (b"\x00\x3c", b"\x00\x50\x00", "312"),
        (b"\x00\x50", b"\x00\x3c", None),
        (b"\x01", b"", None),
        (b"", b"", r"\xff"),
    ],
)
def test_scan_filters_by_key_range_and_pattern(table, keys, start, stop, pattern):
    keys_in_range = [key for key in keys if start <= key and (not stop or key < stop)]
    expected = [
        key for key in keys_in_range if re.search((pattern or "").encode(), key)
    ]
    assert found(table, Scan(start, stop, pattern)) == expected


@pytest.mark.parametrize("prefix", [b"", b"\x00", b"\xff\xff", b"\x00\x3d\xff"])
def test_prefix_scan_returns_matching_keys(table, keys, prefix):
    assert found(table, Scan.of_prefix(prefix)) == [
        key for key in keys if key.startswith(prefix)
    ]


def test_exact_key_scan_does_not_match_by_prefix(table):
    assert found(table, Scan.of_key(b"\xff\xff")) == [b"\xff\xff"]
    assert found(table, Scan.of_key(b"\xff")) == []


def test_aircraft_scan_prunes_to_single_region(table, keys):
    scan = Scan.of_aircraft(table, "RW7", "QK-31")
    salt = plain.salt("RW7QK-31")
    assert (
        found(table, scan)
        == [key for key in keys if key.startswith(bytes([0, salt]) + b"RW7|QK-31|")]
        != []
    )
    plan = get_executed_plan(scan_table(table, scan))
    assert re.search(rf"PartitionFilters: \[.*region#\d+ = {salt // 10}\)", plan)
    assert "GreaterThanOrEqual(row_key" in plan


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "pushed, broadcast, in_plan",
    [
        (1000, 10**6, "In(row_key"),
        (5, 10**6, "BroadcastHashJoin"),
        (5, 5, "SortMergeJoin"),
    ],
)
def test_key_lookup_returns_same_rows_for_every_strategy(
    spark, table, keys, monkeypatch, pushed, broadcast, in_plan
):
    monkeypatch.setattr(key_sets, "MAX_PUSHED_KEYS", pushed)
    monkeypatch.setattr(key_sets, "MAX_BROADCAST_BYTES", broadcast)
    expected_keys = [(key,) for key in keys[:40] + keys[-5:]]
    key_set = KeySet(
        spark.createDataFrame(
            [*expected_keys, *expected_keys, (b"absent",)], "row_key binary"
        )
    )
    assert in_plan in get_executed_plan(lookup_rows_by_key(table, key_set))
    assert_same_rows(
        lookup_rows_by_key(table, key_set).select("row_key").distinct(), expected_keys
    )
    filtered_keys = set(
        collect_rows(table.newest().narrowed_to(key_set).read().select("row_key"))
    )
    assert set(expected_keys) <= filtered_keys and len(filtered_keys) <= len(
        expected_keys
    ) + 3 * (in_plan == "SortMergeJoin")


def make_sequential_keys(spark, *range_args):
    """Generate 80-byte row keys, with one salt per 20,000 consecutive IDs."""
    return spark.range(*range_args).selectExpr(
        "concat(unhex(printf('%04x', id div 20000)), binary(lpad(id, 78))) row_key"
    )


@pytest.fixture(scope="module")
def large_table(spark):
    cells = make_sequential_keys(spark, 0, 2_000_000, 5).selectExpr(
        "*", "'f' family", "'D' qualifier", "'1' cell_value"
    )
    return (
        Warehouse.fresh(spark).table("event").create().upsert(cells, CELLS, ranged=True)
    )


@pytest.mark.parametrize("count", [500, 5000, 500_000])
def test_key_set_of_any_size_prunes_files_and_filters_before_shuffle(
    spark, large_table, count
):
    key_set = KeySet(make_sequential_keys(spark, 0, 3 * count, 3))
    documents = stored_documents(large_table.newest().narrowed_to(key_set))
    pre_shuffle = get_executed_plan(documents).partition(
        "Exchange hashpartitioning(row_key"
    )[2]
    assert re.search(r"BroadcastHashJoin .* LeftSemi", pre_shuffle)
    assert re.search(r"PartitionFilters: \[[^]]*region#", pre_shuffle)
    assert re.search(r"PushedFilters: \[.*(In|LessThanOrEqual)\(row_key", pre_shuffle)
    assert count // 5 <= documents.count() <= 1.02 * count // 5


def test_batch_reads_use_table_layout_and_skip_unrelated_regions(spark, warehouse):
    lines = [
        ("a", "F", week(1), make_event_line(sn=f"S{n}", ldsdata=f"text {n}"))
        for n in range(8)
    ]
    table = warehouse.table("F:event").create(Layout(8, 1, "g"))
    load_lines(spark.createDataFrame(lines, LINE_SCHEMA), EVENT_LINES, table)
    first_key, second_key = (
        plain.row_key("F", sn, START_MS, "7", 1000, salts=8) for sn in ("S1", "S2")
    )
    for path in Path(table.path).glob("data/*/region=*/*.parquet"):
        if path.parent.name not in (
            f"region={first_key[1]}",
            f"region={second_key[1]}",
        ):
            # Deliberately corrupt the file so the test fails if it is read.
            path.write_bytes(b"damaged")
    key_requests = spark.createDataFrame(
        [(1, "get", first_key, None), (2, "range", second_key, first_key[:1])],
        KEY_REQUEST_SCHEMA,
    )
    aircraft_requests = spark.createDataFrame(
        [(1, "F", "S2", None, None)], AIRCRAFT_REQUEST_SCHEMA
    )
    responses, *totals = serve_reads(
        warehouse, "F", "event", key_requests, aircraft_requests, ["ldsdata"]
    )
    expected = [
        ("key", 1, 1, 14, "text 1"),
        ("key", 2, 0, 0, None),
        ("aircraft", 1, 1, 14, "text 2"),
    ]
    assert_same_rows(responses.drop("key_hex"), expected)
    assert totals == [2, 28]
