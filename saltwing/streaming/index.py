"""Keep the search collection and its facet counts in sync with the change feed or with incoming loads."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltwing.functions.columns import union_all
from saltwing.operators.cells import Field
from saltwing.operators.contents import lookup_rows_by_key
from saltwing.operators.documents import (
    build_changed_documents,
    ensure_collection,
    get_latest_changes,
    drop_unknown_fields,
    rebuild_collection,
    stored_documents,
    as_string_mapping,
    update_collection,
)
from saltwing.operators.lines import EVENT_LINES
from saltwing.operators.loading import load_lines
from saltwing.operators.search import count_facets
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import EVENT_ROWS, RowKind
from saltwing.sources.snapshots import WriteStep
from saltwing.sources.tables import Table
from saltwing.sources.workspace import checkpoint_to_shared_dir
from saltwing.streaming.runner import StreamConfig

# Each batch writes signed count deltas; values whose total drops to zero are filtered out on read.
FACET_COUNTS = RowKind(
    "facet counts",
    "field string, facet_value string, documents bigint",
    keys=["field", "facet_value"],
    totals={"documents": "sum"},
    live="documents > 0",
)


class Facets(NamedTuple):
    """An incrementally updated facet count table and the document fields to facet on."""

    table: Table
    fields: Sequence[str]


def stream_load_and_index(
    lines: DataFrame,
    table: Table,
    mapping: Sequence[Field],
    collection: Table,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert event lines into a table and index each batch as soon as it is committed.

    The collection is updated from the table rather than the stream, so it also picks up rows committed by a
    concurrent bulk load, or committed but not indexed by an earlier run.
    """
    update_collection(table.ensure(kind=EVENT_ROWS), mapping, collection)

    def write_batch(batch: DataFrame, step: WriteStep) -> None:
        update_collection(
            load_lines(batch, EVENT_LINES, table, step=step), mapping, collection
        )

    return config.each_batch(lines, write_batch)


def follow_changes(
    changes: DataFrame,
    table: Table,
    mapping: Sequence[Field],
    collection: Table,
    config: StreamConfig,
    facets: Facets | None = None,
) -> StreamingQuery:
    """Upsert and delete documents as changes arrive. `table` holds the rows as of the start of the change feed.

    The streaming state holds the latest change to every cell seen in the feed, so a late or duplicate change cannot
    overwrite a newer one. An empty collection or facet table is backfilled first.
    """
    kind = ensure_collection(collection, mapping, table.layout).kind
    if not collection.newest().segments:
        rebuild_collection(table, mapping, collection)
    if facets and not facets.table.ensure(kind=FACET_COUNTS).newest().segments:
        facets.table.upsert(
            count_facets(collection.read(), facets.fields), FACET_COUNTS
        )

    def write_batch(batch: DataFrame, step: WriteStep) -> None:
        latest_changes = checkpoint_to_shared_dir(batch)
        if collection.newest().includes(step):
            return
        keys = KeySet(latest_changes.select("row_key"))
        base_docs = stored_documents(
            table.newest().narrowed_to(keys), as_string_mapping(mapping)
        )
        changed_docs = build_changed_documents(latest_changes, base_docs, mapping)
        if facets:
            # Update the counts first: they depend on the old documents, which a retried batch must still see.
            changed_docs = checkpoint_to_shared_dir(changed_docs)
            deltas = _compute_facet_deltas(
                lookup_rows_by_key(collection, keys), changed_docs, facets.fields
            )
            facets.table.upsert(deltas, FACET_COUNTS, step)
        collection.upsert(drop_unknown_fields(changed_docs, kind), kind, step)

    return config.each_batch(get_latest_changes(changes, mapping), write_batch)


def _compute_facet_deltas(
    old_docs: DataFrame, changed_docs: DataFrame, fields: Sequence[str]
) -> DataFrame:
    decrements = old_docs.select(*fields, F.lit(-1).alias("_weight"))
    increments = changed_docs.where("deleted IS NULL").select(
        *fields, F.lit(1).alias("_weight")
    )
    return count_facets(
        union_all([decrements, increments]), fields, F.col("_weight")
    ).where("documents != 0")
