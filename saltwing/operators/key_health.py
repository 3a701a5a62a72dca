"""Row key validation and analysis of row distribution across regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex, matching_condition_names, union_all
from saltwing.functions.keys import (
    aircraft_salt,
    decode_uint_prefix,
    strip_salt,
    filter_well_formed_keys,
    salt_from_hash,
    string_hash,
    with_key_fields,
)
from saltwing.functions.text import time_ms
from saltwing.layout import STANDARD_LAYOUT, Layout
from saltwing.operators.cells import (
    count_event_cells,
    get_latest_cells,
    event_field,
    pivot_cells,
)
from saltwing.operators.table_specs import salts_of_spec
from saltwing.schema import AIRCRAFT_KEYS, EVENT_FIELDS

_VERSION_BYTES = 8


def get_distinct_keys(rows: DataFrame) -> DataFrame:
    return rows.select("row_key").distinct()


def parse_keys(rows: DataFrame) -> DataFrame:
    """Parse each distinct key into its salt and, if it is well-formed, its five components."""
    return with_key_fields(get_distinct_keys(rows)).select(
        key_hex(),
        decode_uint_prefix(F.col("row_key"), 2).alias("salt"),
        "well_formed",
        *AIRCRAFT_KEYS,
        "optime_ms",
        "id",
        F.col("key_offset_ms").alias("offset_ms"),
    )


def audit_event_keys(cells: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Report issues that would make a lookup miss or misread a row, with one row per key and `finding`."""
    fields = [
        event_field(name, family=layout.family)
        for name in ("sn", "eid", "optime", "ts")
    ]
    pivoted = pivot_cells(
        cells, fields, count_event_cells(layout.family).alias("event_cells")
    )
    rows = with_key_fields(pivoted.withColumnRenamed("sn", "sn_cell"))
    # Rows with the same logical key differ only in the two salt bytes, so a partition has at most 65,536 rows.
    logical_key_window = Window.partitionBy(strip_salt(F.col("row_key")))
    start_ms = F.col("optime_ms")
    optime = F.col("optime")
    ts = F.col("ts")
    checks = {
        "wrong_salt": decode_uint_prefix(F.col("row_key"), 2)
        != aircraft_salt(layout.salts),
        "twin": F.col("salted_forms") > 1,
        "cells_missing": F.col("event_cells") < len(EVENT_FIELDS),
        "sn_differs": F.col("sn_cell") != F.col("sn"),
        "eid_differs": F.col("eid") != F.col("id"),
        "optime_differs": optime.isNotNull() & ~time_ms(optime).eqNullSafe(start_ms),
        "ts_differs": ts.isNotNull()
        & ~time_ms(ts).eqNullSafe(start_ms + F.col("key_offset_ms")),
    }
    findings = F.when(F.col("well_formed"), matching_condition_names(checks)).otherwise(
        F.array(F.lit("malformed"))
    )
    with_counts = rows.withColumn("salted_forms", F.count("*").over(logical_key_window))
    return with_counts.select(key_hex(), F.explode(findings).alias("finding"))


def region_balance(rows: DataFrame, layout: Layout = STANDARD_LAYOUT) -> DataFrame:
    """Return row count, aircraft count, top aircraft's row count and row share per region, including empty regions."""
    keys = with_key_fields(get_distinct_keys(rows)).withColumn(
        "region", layout.region_of(F.col("row_key"))
    )
    per_aircraft = keys.groupBy("region", *AIRCRAFT_KEYS).agg(
        F.count("*").alias("keys")
    )
    all_regions = rows.sparkSession.range(0, layout.regions, 1, 1).selectExpr(
        "int(id) AS region", "0L AS keys"
    )
    aircraft_key_count = F.when(F.col("sn").isNotNull(), F.col("keys"))
    region_stats = (
        union_all([per_aircraft, all_regions])
        .groupBy("region")
        .agg(
            F.sum("keys").alias("row_count"),
            F.count(aircraft_key_count).alias("aircraft"),
            F.coalesce(F.max(aircraft_key_count), F.lit(0)).alias("top_aircraft_rows"),
        )
    )
    # The unpartitioned window is safe because there is only one row per region.
    share = F.try_divide("row_count", F.sum("row_count").over(Window.partitionBy()))
    return region_stats.withColumn("share", F.coalesce(share, F.lit(0.0)))


def compute_region_sizes(
    cells: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Return the uncompressed size of each region's latest cells and the `parts` needed to fit the size limit."""
    cell_bytes = sum(
        map(F.octet_length, ["row_key", "family", "qualifier", "cell_value"]),
        _VERSION_BYTES,
    )
    by_region = get_latest_cells(cells).groupBy(
        layout.region_of(F.col("row_key")).alias("region")
    )
    fill_ratio = F.try_divide("bytes", F.lit(layout.max_region_bytes))
    region_sizes = by_region.agg(
        F.count("*").alias("cells"), F.sum(cell_bytes).alias("bytes")
    )
    return region_sizes.withColumns({"fill": fill_ratio, "parts": F.ceil(fill_ratio)})


def compare_layouts(specs: DataFrame, rows: DataFrame) -> DataFrame:
    """Measure how evenly each valid spec would distribute the well-formed keys of `rows` across salts and regions.

    All keys of an aircraft share a salt, so keys are counted once per aircraft and only those counts are
    assigned to regions for each layout.
    """
    layout_cols = ["regions", "salts_per_region", "salts"]
    candidates = (
        specs.withColumn("salts", salts_of_spec())
        .where("salts IS NOT NULL")
        .select("spec_id", *layout_cols)
    )
    # This array is bounded: fewer than 350,000 (regions, salts_per_region) pairs have a product that fits in the salt.
    layouts = candidates.agg(F.collect_set(F.struct(*layout_cols))).scalar()
    aircraft = (
        filter_well_formed_keys(get_distinct_keys(rows))
        .groupBy(*AIRCRAFT_KEYS)
        .agg(F.count("*").alias("keys"))
    )
    per_salt = (
        aircraft.select(
            "keys",
            string_hash(F.concat(*AIRCRAFT_KEYS)).alias("hash"),
            layouts.alias("layouts"),
        )
        .select("keys", "hash", F.inline("layouts"))
        .groupBy(
            *layout_cols, salt_from_hash(F.col("hash"), F.col("salts")).alias("salt")
        )
        .agg(F.sum("keys").alias("keys"))
    )
    per_region = per_salt.groupBy(
        *layout_cols, F.expr("salt DIV salts_per_region").alias("region")
    ).agg(F.count("*").alias("used_salts"), F.sum("keys").alias("keys"))
    stats = per_region.groupBy(*layout_cols).agg(
        F.sum("used_salts").cast("int").alias("used_salts"),
        F.count("*").cast("int").alias("used_regions"),
        F.max("keys").alias("max_region_rows"),
        F.when(F.count("*") == F.col("regions"), F.min("keys")).alias(
            "min_region_rows"
        ),
        (F.max("keys") * F.col("regions") / F.sum("keys")).alias("skew"),
    )
    count_cols = ["used_salts", "used_regions", "max_region_rows", "min_region_rows"]
    return (
        candidates.join(stats, layout_cols, "left")
        .fillna(0, count_cols)
        .select("spec_id", "salts", *count_cols, "skew")
    )
