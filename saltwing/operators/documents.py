"""Build and maintain the search collection: one typed document per event row, populated from a field mapping."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from saltwing.functions.columns import key_hex, matching_condition_names, union_all
from saltwing.functions.text import (
    COLLECTION_DATE_PATTERN,
    DATE_FORMATS,
    DateFormat,
    format_timestamp,
    parse_date,
)
from saltwing.layout import STANDARD_LAYOUT, Layout
from saltwing.operators.cells import Field, get_latest_cells, pivot_cells
from saltwing.operators.changes import normalize_changes
from saltwing.operators.contents import resolve_field_column, field_values, table_parts
from saltwing.operators.lines import EVENT_LINES
from saltwing.operators.loading import load_lines
from saltwing.sources.files import HadoopFileSystem
from saltwing.sources.key_sets import KeyBloomFilter, KeySet
from saltwing.sources.kinds import CELLS, EVENT_ROWS, RowKind
from saltwing.sources.snapshots import TablePart, Snapshot, WriteStep
from saltwing.sources.tables import Table
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Event document fields: name, source cell qualifier and type.
EVENT_MAPPING = (
    Field("rdf_name", "F"),
    Field("sn", "SN"),
    Field("optime", "OT"),
    Field("event_id", "EI"),
    Field("event_name", "EN"),
    Field("timestamp", "T"),
    Field("duration", "D", "int"),
    Field("exceedence", "X", "int"),
    Field("pilot_initiated", "PI", "boolean"),
    Field("has_lds", "HL", "boolean"),
    Field("event_type", "ET"),
    Field("event_func", "EF"),
    Field("insert_idx", "II", "int"),
    Field("lds_data", "LD"),
)

# The cells that hold a date in one of several formats.
DATE_FIELDS = (Field("dated", "dated", "date"), Field("received", "received", "date"))

# Loads exceeding this fraction of a table's bytes are indexed with a full key scan instead of key lookups.
MIN_BULK_SHARE = 0.1


def read_mapping(spark: SparkSession, path: str) -> list[Field]:
    """Read a mapping from a JSON list of objects with `name`, `qualifier` and optionally `type` and `family`."""
    return [Field(**entry) for entry in HadoopFileSystem(spark).read_json(path)]


def event_mapping(family: str) -> list[Field]:
    """Return the event mapping for the given column family."""
    return [replace(field, family=family) for field in EVENT_MAPPING]


def mapped_fields(*names: str) -> list[Field]:
    """Return the event mapping fields with the given names."""
    fields_by_name = {field.name: field for field in EVENT_MAPPING}
    return [fields_by_name[name] for name in names]


def as_string_mapping(mapping: Sequence[Field]) -> list[Field]:
    """Return the mapping with every field typed as a string, preserving values that would fail conversion."""
    return [replace(field, type="string") for field in mapping]


def is_mapped(mapping: Sequence[Field]) -> Column:
    """Return whether a cell is the source of any field in the mapping."""

    def is_mapped_in_family(family: str) -> Column:
        qualifiers = [field.qualifier for field in mapping if field.family == family]
        return (F.col("family") == family) & F.col("qualifier").isin(qualifiers)

    return reduce(
        or_, map(is_mapped_in_family, sorted({field.family for field in mapping}))
    )


def documents(cells: DataFrame, mapping: Sequence[Field] = EVENT_MAPPING) -> DataFrame:
    """Return the `row_key` and typed fields of every row that has a mapped cell."""
    return pivot_cells(cells.where(is_mapped(mapping)), mapping)


def stored_documents(
    table: Table | Snapshot, mapping: Sequence[Field] = EVENT_MAPPING
) -> DataFrame:
    """Build documents from an event table. Wide-format rows are converted directly, without a shuffle."""
    return union_all(_build_documents(part, mapping) for part in table_parts(table))


def ensure_collection(
    collection: Table, fields: Sequence[Field], layout: Layout = STANDARD_LAYOUT
) -> Table:
    """Create an empty collection with the given fields if none exists. An existing collection keeps its schema."""
    fields_ddl = "".join(f"`{field.name}` {field.column_type}, " for field in fields)
    kind = RowKind(
        "documents",
        f"row_key binary, {fields_ddl}deleted boolean",
        keys=["row_key"],
        live="deleted IS NULL",
    )
    return collection.ensure(layout, kind)


def drop_unknown_fields(docs: DataFrame, kind: RowKind) -> DataFrame:
    """Drop fields that are not in the collection's schema."""
    schema_columns = StructType.fromDDL(kind.schema).names
    return docs.drop(*(name for name in docs.columns if name not in schema_columns))


def rebuild_collection(
    table: Table, mapping: Sequence[Field], collection: Table
) -> Table:
    """Reindex the full table alongside the live collection, then switch over once indexing completes."""
    snapshot = table.newest()
    kind = ensure_collection(collection, mapping, snapshot.layout).kind
    docs = drop_unknown_fields(stored_documents(snapshot, mapping), kind)
    # Rows read directly from sorted files are already range-partitioned by key.
    is_range_partitioned = snapshot.kind == EVENT_ROWS and not snapshot.has_versions
    return collection.switch_to(
        docs, kind, _make_index_step(snapshot), is_range_partitioned
    )


def update_collection(
    table: Table, mapping: Sequence[Field], collection: Table
) -> Table:
    """Incrementally index the rows committed to a table by any writer since the collection's last update.

    The collection records the last indexed commit, so a restart neither skips nor repeats work. It is rebuilt only
    if it is new, or if the table was rewritten rather than appended to.
    """
    snapshot = table.newest()
    step = _make_index_step(snapshot)
    collection_snapshot = ensure_collection(
        collection, mapping, snapshot.layout
    ).newest()
    if collection_snapshot.includes(step):
        return collection
    indexed_snapshot = (
        table.as_of(collection_snapshot.steps[step.writer])
        if step.writer in collection_snapshot.steps
        else None
    )
    if not indexed_snapshot or indexed_snapshot.since(snapshot).segments:
        return rebuild_collection(table, mapping, collection)
    delta = snapshot.since(indexed_snapshot)
    if _is_bulk_load(delta, snapshot):
        new_part, overlapping_parts = snapshot.arrivals(indexed_snapshot)
        merged_docs = union_all(
            _build_documents(part, mapping) for part in overlapping_parts
        ).repartitionByRange("row_key")
        docs = union_all([_build_documents(new_part, mapping), merged_docs])
        return collection.upsert(
            drop_unknown_fields(docs, collection_snapshot.kind),
            collection_snapshot.kind,
            step,
            ranged=True,
        )
    changed_keys = KeySet(
        union_all(
            kind_delta.versions().select("row_key") for kind_delta in delta.by_kind()
        )
    )
    docs = stored_documents(snapshot.narrowed_to(changed_keys), mapping)
    if delta.only(CELLS).segments:
        # Cell-level changes can include deletes, which may leave a row without a document.
        docs = changed_keys.keys.join(
            docs.withColumn("_found", F.lit(True)), "row_key", "left"
        )
        docs = docs.withColumn("deleted", F.when(F.col("_found").isNull(), True))
    return collection.upsert(
        drop_unknown_fields(docs, collection_snapshot.kind),
        collection_snapshot.kind,
        step,
    )


def load_and_index(lines: DataFrame, table: Table, collection: Table) -> Table:
    """Create the event table if needed, load lines into it, and update its collection."""
    load_lines(lines, EVENT_LINES, table.ensure(STANDARD_LAYOUT))
    return update_collection(table, event_mapping(table.layout.family), collection)


def read_live_documents(collection: Table) -> DataFrame:
    """Read a collection's live documents, with the hex-encoded row key as `id`."""
    return (
        collection.read()
        .select(key_hex("id"), "*")
        .drop("row_key", "region", "deleted")
    )


def get_latest_changes(
    changes: DataFrame, mapping: Sequence[Field] = EVENT_MAPPING
) -> DataFrame:
    """Return the latest row delete and the latest change to each mapped cell, per row key in the feed.

    Only `max` aggregates are used, so duplicates and arrival order do not matter and streaming input is supported.
    """
    is_row_delete = F.col("family").isNull()
    change = F.struct("seq", "cell_value")
    return (
        normalize_changes(changes)
        .where(is_row_delete | is_mapped(mapping))
        .groupBy("row_key")
        .agg(
            F.max(F.when(is_row_delete, F.col("seq"))).alias("_deleted_seq"),
            *(
                F.max(F.when(field.is_source(), change)).alias(f"_change_{field.name}")
                for field in mapping
            ),
        )
    )


def build_changed_documents(
    last: DataFrame, before: DataFrame, mapping: Sequence[Field] = EVENT_MAPPING
) -> DataFrame:
    """Build updated documents for the rows in `last`, the output of `get_latest_changes`.

    `before` holds the documents prior to the feed, built with `as_string_mapping`. Rows left without a mapped cell
    are marked `deleted`.
    """
    deleted_seq = F.col("_deleted_seq")

    def resolve_raw_value(field: Field) -> Column:
        change = F.col(f"_change_{field.name}")
        is_latest = change["seq"] == F.greatest(change["seq"], deleted_seq)
        return (
            F.when(is_latest, change["cell_value"])
            .when(deleted_seq.isNull(), F.col(field.name))
            .alias(field.name)
        )

    raw_docs = last.join(before, "row_key", "left").select(
        "row_key", *map(resolve_raw_value, mapping)
    )
    deleted = F.when(
        F.coalesce(*(field.name for field in mapping)).isNull(), True
    ).alias("deleted")
    return raw_docs.select("row_key", *_cast_fields(mapping), deleted)


def detect_index_drift(
    indexed_docs: DataFrame,
    changed_docs: DataFrame,
    mapping: Sequence[Field] = EVENT_MAPPING,
) -> DataFrame:
    """Report missing, orphaned and stale documents, and their differing fields, against `build_changed_documents`."""
    field_names = sorted(field.name for field in mapping)
    old_doc = F.col("_old")
    is_deleted = F.col("deleted").isNotNull()
    stale_fields = matching_condition_names(
        {
            name: old_doc.isNotNull()
            & ~is_deleted
            & ~old_doc[name].eqNullSafe(F.col(name))
            for name in field_names
        }
    )
    joined = changed_docs.join(
        indexed_docs.select("row_key", F.struct(*field_names).alias("_old")),
        "row_key",
        "left",
    )
    drift = (
        F.when(old_doc.isNull() & ~is_deleted, "missing")
        .when(old_doc.isNotNull() & is_deleted, "orphan")
        .when(F.size(stale_fields) > 0, "stale")
    )
    return joined.select(
        key_hex("id"), drift.alias("drift"), stale_fields.alias("fields")
    ).where("drift IS NOT NULL")


def detect_drift_from_changes(
    cells: DataFrame, changes: DataFrame, mapping: Sequence[Field] = EVENT_MAPPING
) -> DataFrame:
    """Run `detect_index_drift` for a collection built from `cells` that has not had `changes` applied."""
    before = checkpoint_to_shared_dir(
        documents(
            KeyBloomFilter(changes.select("row_key")).narrow(cells),
            as_string_mapping(mapping),
        )
    )
    changed_docs = build_changed_documents(
        get_latest_changes(changes, mapping), before, mapping
    )
    return detect_index_drift(
        before.select("row_key", *_cast_fields(mapping)), changed_docs, mapping
    )


def profile_field_quality(
    cells: DataFrame, mapping: Sequence[Field] = EVENT_MAPPING
) -> DataFrame:
    """Report the mapped field, if any, and the counts of empty and unconvertible cells per family and qualifier."""
    raw_value = F.col("cell_value")
    conversion_failed = F.coalesce(
        *(
            F.when(field.is_source(), field.convert(raw_value).isNull())
            for field in mapping
        )
    )
    invalid_value = F.when(conversion_failed & (raw_value != ""), raw_value)
    return (
        get_latest_cells(cells)
        .groupBy("family", "qualifier")
        .agg(
            F.coalesce(
                *(F.when(field.is_source(), field.name) for field in mapping)
            ).alias("field"),
            F.count("*").alias("cells"),
            F.count_if(raw_value == "").alias("empty_cells"),
            F.count(invalid_value).alias("unconvertible"),
            F.min(invalid_value).alias("bad_example"),
        )
    )


def normalise_dates(
    cells: DataFrame,
    fields: Sequence[Field] = DATE_FIELDS,
    input_formats: Sequence[DateFormat] = DATE_FORMATS,
    input_zone: str = "UTC",
    output_pattern: str = COLLECTION_DATE_PATTERN,
    output_zone: str = "UTC",
) -> DataFrame:
    """Return each date cell with its input format number and reformatted value, both null if parsing fails."""
    date_cells = get_latest_cells(cells.where(is_mapped(fields)))
    parsed = date_cells.withColumn(
        "parsed", parse_date(F.col("cell_value"), input_formats, input_zone)
    )
    return parsed.select(
        key_hex("id"),
        F.coalesce(*(F.when(field.is_source(), field.name) for field in fields)).alias(
            "field"
        ),
        F.col("cell_value").alias("raw"),
        "parsed.format_no",
        format_timestamp(F.col("parsed.instant"), output_pattern, output_zone).alias(
            "normalised"
        ),
    )


def _build_documents(part: TablePart, mapping: Sequence[Field]) -> DataFrame:
    if part.kind == CELLS:
        return documents(part.rows, mapping)
    if part.kind != EVENT_ROWS:
        raise ValueError(f"{part.kind.name} cannot be indexed")
    has_mapped_cell = any(resolve_field_column(field, part) for field in mapping)
    return part.rows.where(F.lit(has_mapped_cell)).select(
        "row_key", *field_values(part, mapping)
    )


def _is_bulk_load(delta: Snapshot, table: Snapshot) -> bool:
    has_only_loads = all(
        segment.kind_name == EVENT_ROWS.name and not segment.attached
        for segment in delta.segments
    )
    return has_only_loads and delta.bytes > MIN_BULK_SHARE * table.bytes


def _make_index_step(snapshot: Snapshot) -> WriteStep:
    return WriteStep(f"index of {snapshot.path}", snapshot.number)


def _cast_fields(mapping: Sequence[Field]) -> list[Column]:
    return [field.convert(F.col(field.name)).alias(field.name) for field in mapping]
