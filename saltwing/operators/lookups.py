"""Batch lookups that serve many read requests with joins instead of one scan per request."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import (
    key_hex,
    union_with_label,
    named_struct,
    union_all,
)
from saltwing.functions.keys import (
    MAX_START_MS,
    aircraft_salt,
    build_row_key,
    decode_uint_prefix,
    logical_key_prefix,
    logical_key,
    prefix_end,
    reverse_timestamp,
    extract_start_ms,
)
from saltwing.layout import STANDARD_LAYOUT, Layout
from saltwing.operators.cells import Field, event_field, pivot_cells_with_count
from saltwing.operators.contents import table_rows
from saltwing.operators.events import extract_events
from saltwing.operators.ordering import (
    RunningAggregate,
    range_join,
    aggregate_ranges,
    with_position,
)
from saltwing.operators.scans import count_rows_and_cells
from saltwing.operators.series import build_valid_curves, extract_chunks
from saltwing.schema import AIRCRAFT_KEYS, OPERATION_KEYS
from saltwing.sources.key_sets import KeyBloomFilter, build_range_predicate
from saltwing.sources.snapshots import Snapshot
from saltwing.sources.warehouse import Warehouse
from saltwing.sources.workspace import checkpoint_to_shared_dir


class BatchReadResult(NamedTuple):
    """Checkpointed results of a batch read, with total row and cell counts."""

    answers: DataFrame
    row_count: int
    cell_count: int


def serve_reads(
    warehouse: Warehouse,
    namespace: str,
    table_name: str,
    key_requests: DataFrame,
    aircraft_requests: DataFrame,
    shown: Sequence[str] = (),
) -> BatchReadResult:
    """Serve key and aircraft requests in a single pass over a table, using its salt count and column family.

    Each matched row has `source` ('key' or 'aircraft'), `request_id`, its `position` in key order,
    `key_hex`, its number of `cells` and the event fields listed in `shown`. An unmatched request returns one row with
    position 0. Regions that no request overlaps are pruned.
    """
    snapshot = warehouse.table(f"{namespace}:{table_name}").newest()
    gets = get_requested_keys(key_requests).dropna(subset="row_key")
    point_ranges = gets.selectExpr(
        "request_id", "row_key AS low", "concat(row_key, X'00') AS high"
    )
    key_ranges = union_all([point_ranges, _build_scan_ranges(key_requests)])
    aircraft_ranges = _build_aircraft_key_ranges(
        aircraft_requests, snapshot.layout.salts
    )
    ranges = union_with_label(
        "source", {"key": key_ranges, "aircraft": aircraft_ranges}
    )
    fields = [event_field(field, family=snapshot.layout.family) for field in shown]
    rows = table_rows(prune_regions(snapshot, ranges), fields)

    # Each source has its own key space because aircraft requests only match well-formed keys.
    def build_join_key(key_col: str) -> Column:
        return named_struct(
            source=F.col("source"),
            is_open=F.col(key_col).isNull(),
            row_key=F.col(key_col),
        )

    sources = F.when(
        extract_start_ms(F.col("row_key")).isNull(), F.lit(["key"])
    ).otherwise(F.lit(["key", "aircraft"]))
    candidates = (
        rows.withColumn("source", F.explode(sources))
        .withColumn("key", build_join_key("row_key"))
        .drop("source")
    )
    matched = checkpoint_to_shared_dir(
        range_join(
            candidates,
            ranges.withColumns(
                {bound: build_join_key(bound) for bound in ("low", "high")}
            ),
        )
    )

    requests = union_with_label(
        "source", {"key": key_requests, "aircraft": aircraft_requests}
    )
    unmatched = requests.join(
        matched.where("position = 1"), ["source", "request_id"], "left_anti"
    )
    results = union_all(
        [
            matched,
            unmatched.selectExpr(
                "source", "request_id", "0L AS position", "0L AS cells"
            ),
        ]
    )
    columns = ["source", "request_id", "position", key_hex(), "cells", *shown]
    return BatchReadResult(
        results.select(*columns), *count_rows_and_cells(matched).first()
    )


def prune_regions(snapshot: Snapshot, ranges: DataFrame) -> Snapshot:
    """Restrict a snapshot to regions that overlap any [`low`, `high`) key range. A null `high` is unbounded."""
    layout = snapshot.layout
    bounds = layout.region_of(F.col("low")).alias("first"), layout.region_before(
        F.col("high")
    ).alias("last")
    spans = (
        ranges.where("high IS NULL OR low < high")
        .select(*bounds)
        .groupBy("first")
        .agg(F.max("last").alias("last"))
    )
    regions = sorted(
        row[0]
        for row in spans.select(F.explode(F.sequence("first", "last")))
        .distinct()
        .collect()
    )
    start_keys = [b"", *map(layout.start_key, range(1, layout.regions)), None]
    return snapshot.where(
        build_range_predicate(
            "row_key", [start_keys[region : region + 2] for region in regions]
        ),
        regions,
    )


def number_rows(cells: DataFrame) -> DataFrame:
    """Return each row's position in key order and the global position of its first cell."""
    numbered = with_position(
        pivot_cells_with_count(cells),
        [],
        ["row_key"],
        cells_before=RunningAggregate("sum", F.col("cells")),
    )
    first_cell = (F.col("cells_before") + 1).alias("first_cell_position")
    return numbered.select(
        key_hex(), F.col("position").alias("row_position"), "cells", first_cell
    )


def get_requested_keys(requests: DataFrame) -> DataFrame:
    """Return the `request_id` and `row_key` of each 'get' request."""
    return requests.where("request_kind = 'get'").select(
        "request_id", F.col("start_key").alias("row_key")
    )


def get_rows(
    requests: DataFrame, cells: DataFrame, fields: Sequence[Field]
) -> DataFrame:
    """Look up each 'get' request, returning a `found` flag, the number of `cells` and the selected fields."""
    gets = get_requested_keys(requests)
    rows = pivot_cells_with_count(
        KeyBloomFilter(gets.select("row_key")).narrow(cells), fields
    )
    return gets.join(rows, "row_key", "left").select(
        "request_id",
        F.col("cells").isNotNull().alias("found"),
        F.coalesce("cells", F.lit(0)).alias("cells"),
        *(field.name for field in fields),
    )


def scan_ranges(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Return row and cell counts and first and last keys per 'prefix' or 'range' request. Empty bounds are unbounded."""
    rows = pivot_cells_with_count(cells).withColumnRenamed("row_key", "key")
    return aggregate_ranges(rows, _build_scan_ranges(requests), weight="cells").select(
        "request_id",
        "row_count",
        F.col("total").alias("cell_count"),
        F.hex("first_key").alias("first_hex"),
        F.hex("last_key").alias("last_hex"),
    )


def count_requests_by_region(
    requests: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Count `gets` and `scans` per region. A scan counts towards every region its key range overlaps."""
    keys = get_requested_keys(requests).where("row_key IS NOT NULL")
    gets = keys.select(
        layout.region_of(F.col("row_key")).alias("region"), F.lit(True).alias("is_get")
    )
    scanned_regions = F.sequence(
        layout.region_of(F.col("low")), layout.region_before(F.col("high"))
    )
    ranges = _build_scan_ranges(requests).where("high IS NULL OR low < high")
    scans = ranges.select(
        F.explode(scanned_regions).alias("region"), F.lit(True).alias("is_scan")
    )
    counts = F.count("is_get").alias("gets"), F.count("is_scan").alias("scans")
    return union_all([gets, scans]).groupBy("region").agg(*counts)


def get_aircraft_events(
    requests: DataFrame, cells: DataFrame, salts: int = STANDARD_LAYOUT.salts
) -> DataFrame:
    """Return the events for each request's aircraft and time window, numbered in key order (latest operation first)."""
    events = extract_events(
        _filter_requested_aircraft(cells, requests), event_field("eventname")
    )
    rows = events.select(
        F.col("row_key").alias("key"),
        "row_key",
        "optime_ms",
        "eid",
        "offset_ms",
        "eventname",
    )
    return range_join(rows, _build_aircraft_key_ranges(requests, salts)).select(
        "request_id",
        "position",
        key_hex(),
        "optime_ms",
        "eid",
        (F.col("optime_ms") + F.col("offset_ms")).alias("ts_ms"),
        "eventname",
    )


def get_aircraft_curves(
    requests: DataFrame, series_rows: DataFrame, salts: int = STANDARD_LAYOUT.salts
) -> DataFrame:
    """Return the valid points per series for each request's aircraft and time window, as time-ordered arrays.

    Each curve is decoded and merged once, even if multiple requests match it.
    """
    has_valid_salt = decode_uint_prefix(F.col("row_key"), 2) == aircraft_salt(salts)
    chunks = extract_chunks(_filter_requested_aircraft(series_rows, requests)).where(
        has_valid_salt
    )
    operations = chunks.groupBy(*OPERATION_KEYS).agg(F.min("row_key").alias("key"))
    matched = checkpoint_to_shared_dir(
        range_join(operations, _build_aircraft_key_ranges(requests, salts))
    )
    curves = build_valid_curves(
        chunks.join(
            matched.select(*OPERATION_KEYS).distinct(), OPERATION_KEYS, "left_semi"
        )
    )
    return matched.join(curves, OPERATION_KEYS).select(
        "request_id", "optime_ms", "id", "chunks", "offsets", "readings"
    )


def _build_scan_ranges(requests: DataFrame) -> DataFrame:
    """Convert 'prefix' and 'range' requests to [`low`, `high`) key ranges. A null `high` is unbounded."""
    start = F.coalesce("start_key", F.lit(b""))
    stop = F.when(F.length("stop_key") > 0, F.col("stop_key"))
    high = F.when(F.col("request_kind") == "prefix", prefix_end(start)).otherwise(stop)
    scans = requests.where("request_kind IN ('prefix', 'range')")
    return scans.select("request_id", start.alias("low"), high.alias("high"))


def _filter_requested_aircraft(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Prefilter rows to the requested aircraft at scan time, using a Bloom filter on the raw key prefix."""
    bloom_filter = KeyBloomFilter(requests.select(logical_key().alias("aircraft")))
    aircraft_prefix = logical_key_prefix(F.col("row_key"), len(AIRCRAFT_KEYS))
    return bloom_filter.narrow(rows.withColumn("aircraft", aircraft_prefix)).drop(
        "aircraft"
    )


def _build_aircraft_key_ranges(requests: DataFrame, salts: int) -> DataFrame:
    """Convert requests to row key ranges. Keys use reverse timestamps, so the window's end is the lower bound."""

    def build_boundary_key(time_col: str, default_ms: int) -> Column:
        first_ms = F.coalesce(
            F.unix_millis(time_col)
            + (F.unix_micros(time_col) % 1000 != 0).cast("long"),
            F.lit(default_ms),
        )
        # "}" sorts immediately after the "|" delimiter that follows the reverse timestamp in the operation's keys.
        reverse_ts = F.concat(
            reverse_timestamp(F.greatest(first_ms, F.lit(0))).cast("string"), F.lit("}")
        )
        return build_row_key(aircraft_salt(salts), logical_key(reverse_ts))

    # Skip aircraft identifiers that are null or contain the "|" delimiter, as they cannot match a well-formed key.
    return requests.where(~F.concat(*AIRCRAFT_KEYS).contains("|")).select(
        "request_id",
        build_boundary_key("to_time", MAX_START_MS + 1).alias("low"),
        build_boundary_key("from_time", 0).alias("high"),
    )
