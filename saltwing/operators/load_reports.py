"""Load reports: line counts, silent overwrites, data loss, change previews and merge outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import (
    key_hex,
    union_with_label,
    matching_condition_names,
    named_struct,
    union_all,
)
from saltwing.functions.keys import with_row_key
from saltwing.layout import STANDARD_LAYOUT
from saltwing.operators.cells import event_field, pivot_cells
from saltwing.operators.lines import (
    ACCEPTED,
    CORRUPT,
    HEADER,
    accepted,
    has_verdict,
    is_rejected,
)
from saltwing.schema import (
    AIRCRAFT_KEYS,
    DAY_MS,
    EVENT_FIELDS,
    OPERATION_KEYS,
    PAYLOAD_COLUMNS,
)
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import CELLS
from saltwing.sources.snapshots import Snapshot
from saltwing.sources.tables import Table
from saltwing.sources.workspace import checkpoint_to_shared_dir


def summarise_line_counts(validated: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count total, header, rejected, corrupt and accepted lines, and distinct row keys, per group."""
    return validated.groupBy(*group_cols).agg(
        F.count("*").alias("lines"),
        F.count_if(has_verdict(HEADER)).alias("headers"),
        F.count_if(is_rejected()).alias("rejected"),
        F.count_if(has_verdict(CORRUPT)).alias("corrupt"),
        F.count_if(has_verdict(ACCEPTED)).alias("accepted"),
        F.count_distinct("row_key").alias("row_keys"),
    )


def count_rejects_by_line(quarantined: DataFrame) -> DataFrame:
    """Count occurrences of each distinct quarantined line per file, across all loads."""
    return quarantined.groupBy("file_path", "line", "reason", "payload").agg(
        F.sum("copies").alias("copies")
    )


def count_rejects_by_file(quarantined: DataFrame) -> DataFrame:
    """Count quarantined lines per file and rejection reason."""
    return quarantined.groupBy("file_path", "reason").agg(
        F.sum("copies").alias("lines")
    )


def compute_delivery_delays(validated: DataFrame, late_after_days: float) -> DataFrame:
    """Summarise delays from operation start to first load per aircraft, and count late and resent operations."""
    first_load = F.min("loaded_at")
    delay = F.col("delay_days")
    operations = (
        accepted(validated)
        .groupBy(*OPERATION_KEYS)
        .agg(
            ((F.unix_micros(first_load) / 1000 - F.col("optime_ms")) / DAY_MS).alias(
                "delay_days"
            ),
            (F.max("loaded_at") > first_load).alias("resent"),
        )
    )
    return operations.groupBy(*AIRCRAFT_KEYS).agg(
        F.count("*").alias("operations"),
        F.count_if(delay > late_after_days).alias("late_operations"),
        F.count_if("resent").alias("resent_operations"),
        F.avg(delay).alias("mean_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )


def find_key_conflicts(
    validated_events: DataFrame, salts: int = STANDARD_LAYOUT.salts
) -> DataFrame:
    """Find keys with conflicting event lines, reporting the differing fields and whether the latest load has a tie."""
    records = checkpoint_to_shared_dir(
        _count_duplicate_key_variants(accepted(validated_events), salts)
    )
    variants = (
        records.groupBy("row_key", "variant")
        .agg(
            F.sum("copies").alias("copies"),
            F.unix_micros(F.max("loaded_at")).alias("last_load"),
        )
        .withColumn("parts", F.split("variant", "\t"))
    )
    parts = F.col("parts")
    last_load = F.col("last_load")
    field_differs = {
        name: F.min(parts[index]) != F.max(parts[index])
        for index, name in enumerate(EVENT_FIELDS)
    }
    # The latest load has multiple variants if and only if its maximum and minimum variants differ.
    latest_max = F.max(F.struct(last_load, "variant"))
    latest_min = F.min(F.struct(-last_load, "variant"))
    key_stats = variants.groupBy("row_key").agg(
        F.sum("copies").alias("lines"),
        F.count("*").alias("variants"),
        F.array_join(matching_condition_names(field_differs), ",").alias("differing"),
        (latest_max["variant"] != latest_min["variant"]).alias("tied"),
    )
    load_counts = records.groupBy("row_key").agg(
        F.count_distinct("loaded_at").alias("loads")
    )
    conflicts = key_stats.where("variants > 1").join(load_counts, "row_key")
    return conflicts.select(
        key_hex(), "lines", "variants", "loads", "differing", "tied"
    )


def find_parameter_collisions(validated_series: DataFrame) -> DataFrame:
    """Find keys shared by multiple parameters, reporting the one retained and how many lines the others lose."""
    per_parameter = (
        accepted(validated_series)
        .groupBy("row_key", "param_id")
        .agg(
            F.count("*").alias("lines"),
            F.max(F.struct("loaded_at", "line")).alias("best"),
        )
    )
    per_key = per_parameter.groupBy("row_key").agg(
        F.sum("lines").alias("lines"),
        F.sort_array(F.collect_list("param_id")).alias("param_ids"),
        F.max_by(F.struct("param_id", "lines"), "best").alias("kept"),
    )
    return per_key.where(F.size("param_ids") > 1).select(
        key_hex(),
        "lines",
        "param_ids",
        F.col("kept.param_id").alias("kept_param_id"),
        (F.col("lines") - F.col("kept.lines")).alias("lost_lines"),
    )


def find_truncated_payloads(validated_series: DataFrame) -> DataFrame:
    """Find truncated payloads in accepted lines, with their received and recovered byte counts."""
    payloads = [
        named_struct(
            payload=F.lit(name),
            cut_short=F.col(name)["cut_short"],
            packed=F.col(name)["packed_bytes"],
            recovered=F.length(F.col(name)["data"]),
        )
        for name in PAYLOAD_COLUMNS
    ]
    truncated = (
        accepted(validated_series)
        .select("file_path", "row_key", F.inline(F.array(*payloads)))
        .where("cut_short")
    )
    return truncated.groupBy("file_path", key_hex(), "payload").agg(
        F.count("*").alias("lines"),
        F.sum("packed").alias("packed_bytes"),
        F.sum("recovered").alias("recovered_bytes"),
    )


def preview_load(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the cells of existing rows that loading the event `rows` would add, overwrite or skip as stale."""
    fields = [event_field(name).within(cells) for name in EVENT_FIELDS]
    version = F.struct("written_at", "cell_value")
    stored = pivot_cells(
        cells,
        [],
        *(
            F.max(F.when(field.is_source(), version)).alias(f"_{field.name}")
            for field in fields
        ),
    )
    value_pairs = [
        named_struct(
            qualifier=F.lit(field.qualifier),
            stored=F.col(f"_{field.name}"),
            loaded_value=F.col(field.name),
        )
        for field in fields
    ]
    comparisons = rows.join(stored, "row_key").select(
        "row_key", "loaded_at", F.inline(F.array(*value_pairs))
    )
    stored_value = F.col("stored.cell_value")
    effect = (
        F.when(stored_value.isNull(), "add")
        .when(F.col("loaded_at") >= F.col("stored.written_at"), "overwrite")
        .otherwise("stale")
    )
    return comparisons.where(~stored_value.eqNullSafe(F.col("loaded_value"))).select(
        key_hex(),
        "qualifier",
        stored_value.alias("stored_value"),
        "loaded_value",
        effect.alias("effect"),
    )


def summarise_cell_merge(table: Table, output_cols: Sequence[str]) -> DataFrame:
    """Report each event key's origin (loads, existing data or both) and how many of its cells came from loads."""
    sides = table.newest().taking(CELLS).sides()
    cells = union_with_label("side", {"store": sides.cells, "both": sides.both})
    pivoted = pivot_cells(
        cells,
        [event_field(name).within(cells) for name in output_cols],
        F.when(F.bool_or(F.col("side") == "both"), "both")
        .otherwise("store")
        .alias("origin"),
        F.count("*").alias("cells"),
        F.count_if(cells["origin"] == "load").alias("cells_from_load"),
        F.max("written_at").alias("written_at"),
    )
    # After compaction, a load can only be detected from the cells it contributed.
    pivoted = pivoted.withColumn(
        "origin", F.expr("if(cells_from_load > 0, 'both', origin)")
    )
    counts = dict.fromkeys(["cells", "cells_from_load"], F.lit(len(EVENT_FIELDS)))
    load_only = sides.loaded.withColumns(
        {"origin": F.lit("load"), "written_at": F.col("loaded_at"), **counts}
    )
    columns = [
        key_hex(),
        "origin",
        "cells",
        "cells_from_load",
        "written_at",
        *output_cols,
    ]
    return union_all(df.select(*columns) for df in (pivoted, load_only))


def summarise_row_merge(
    before: Snapshot, after: Snapshot, output_cols: Sequence[Column | str]
) -> DataFrame:
    """Return each series key's merge `outcome` and resulting row for the loads between two snapshots.

    Existing rows that cannot match a loaded key skip the shuffle; the rest are pruned to `output_cols` for it.
    """
    loads = after.since(before)
    candidates, unmatched = loads.key_filter().split(before.taking(after.kind).read())
    is_loaded = F.col("loaded")
    combined = union_all(
        [
            candidates.withColumn("loaded", F.lit(False)),
            loads.read().withColumn("loaded", F.lit(True)),
        ]
    )
    latest = F.max_by(
        F.struct(is_loaded, *output_cols),
        F.struct(*map(F.expr, after.kind.precedence), is_loaded),
    )
    outcome = (
        F.when(F.bool_and(is_loaded), "inserted")
        .when(~F.bool_or(is_loaded), "kept")
        .when(latest["loaded"], "replaced")
        .otherwise("stale")
    )
    merged = combined.groupBy("row_key").agg(
        outcome.alias("outcome"), latest.dropFields("loaded").alias("winner")
    )
    unchanged = unmatched.select(
        "row_key", F.lit("kept").alias("outcome"), *output_cols
    )
    return union_all([unchanged, merged.select("row_key", "outcome", "winner.*")])


def _count_duplicate_key_variants(lines: DataFrame, salts: int) -> DataFrame:
    """Count `copies` per key, load and `variant` of the 14 fields, for a superset of the duplicate keys.

    Most keys are unique, so key hashes are counted first and only candidate duplicates are salted and compared.
    """
    hashed = lines.withColumn("key_hash", F.xxhash64("logical_key"))
    duplicate_hashes = KeySet(
        hashed.groupBy("key_hash").count().where("count > 1").select("key_hash")
    )
    variant = F.substring_index("line", "\t", len(EVENT_FIELDS)).alias("variant")
    grouped = with_row_key(duplicate_hashes.narrow(hashed), salts).groupBy(
        "key_hash", "row_key", "loaded_at", variant
    )
    return duplicate_hashes.select(grouped.agg(F.count("*").alias("copies")))
