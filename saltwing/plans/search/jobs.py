"""Jobs that build, validate and query the collection of event documents."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.operators import documents, search
from saltwing.operators.documents import EVENT_MAPPING
from saltwing.operators.search import RELEVANCE_WEIGHTS
from saltwing.sources.exports import read_export, read_lines, open_store_table
from saltwing.sources.warehouse import Warehouse
from saltwing.sources.workspace import checkpoint_to_shared_dir

FACET_FIELDS = ("sn", "event_name", "event_type", "event_func", "pilot_initiated")
NOTABLE_EVENTS_FILTER = (
    "event_type IN ('WARNING', 'CAUTION') AND has_lds AND duration BETWEEN 10 AND 3600"
)


def index_batch_rebuild(spark: SparkSession, dataset: str) -> DataFrame:
    """Reindex the entire event table and return the live documents.

    Searches use the old collection until the new one is complete. Values that cannot be cast to their field's type
    become null, and unmapped cells are dropped.
    """
    table = open_store_table(spark, dataset, "event_store")
    collection = Warehouse.fresh(spark).table("event_documents")
    return documents.read_live_documents(
        documents.rebuild_collection(table, EVENT_MAPPING, collection)
    )


def load_and_index(spark: SparkSession, dataset: str) -> DataFrame:
    """Load event lines into a new event table and index it into a live search collection in one run."""
    lines = read_lines(spark, dataset, "event_lines")
    warehouse = Warehouse.fresh(spark)
    collection = documents.load_and_index(
        lines, warehouse.table("event"), warehouse.table("event_documents")
    )
    return documents.read_live_documents(collection)


def index_field_quality(spark: SparkSession, dataset: str) -> DataFrame:
    """Report whether each kind of cell is indexed and how often its value is invalid for the search field."""
    return documents.profile_field_quality(read_export(spark, dataset, "event_store"))


def index_date_normalise(spark: SparkSession, dataset: str) -> DataFrame:
    """Normalise the 'dated' and 'received' cells from any of four supported formats to ISO instants.

    Unparseable values are listed with nulls.
    """
    return documents.normalise_dates(read_export(spark, dataset, "event_store"))


def index_drift_audit(spark: SparkSession, dataset: str) -> DataFrame:
    """Report the index drift that results from not applying the change feed to a collection.

    Documents are flagged as 'missing', 'orphan' or 'stale'. Fields are compared as typed values, so '7' equals '007'.
    """
    cells = read_export(spark, dataset, "event_store")
    changes = read_export(spark, dataset, "event_changes")
    return documents.detect_drift_from_changes(cells, changes)


def search_facets(
    spark: SparkSession, dataset: str, where: str = "exceedence >= 1"
) -> DataFrame:
    """Rank the values of five facet fields by descending frequency among the documents matching a filter."""
    return search.rank_facets(
        _search_documents(spark, dataset, where, *FACET_FIELDS), FACET_FIELDS
    )


def search_filtered_top(
    spark: SparkSession,
    dataset: str,
    where: str = NOTABLE_EVENTS_FILTER,
    size: int = 100,
) -> DataFrame:
    """Return the first page of documents matching a filter, ordered by descending severity and duration.

    The default filter selects warnings and cautions with LDS data that lasted from ten seconds to an hour.
    """
    output_fields = [
        "sn",
        "event_name",
        "timestamp",
        "event_type",
        "exceedence",
        "duration",
    ]
    hits = _search_documents(spark, dataset, where, *output_fields)
    order = [F.desc_nulls_last("exceedence"), F.desc("duration"), F.asc("id")]
    return search.get_first_page(
        checkpoint_to_shared_dir(hits.select(key_hex("id"), *output_fields)),
        order,
        size,
    )


def search_lds_words(
    spark: SparkSession, dataset: str, query: str = "chip detector"
) -> DataFrame:
    """Return the documents whose diagnostic text contains every query term, and flag phrase matches."""
    hits = search.match_all_terms(
        _read_documents(spark, dataset, "sn", "lds_data"), "lds_data", query
    )
    return hits.select(key_hex("id"), "sn", "words", "matches", "phrase")


def search_ranked(
    spark: SparkSession,
    dataset: str,
    query: str = "gearbox chip detector",
    size: int = 100,
) -> DataFrame:
    """Return the top documents for a free-text query, ranked by BM25 over event name and diagnostic text."""
    output_fields = ["sn", "event_name", "timestamp"]
    return search.rank_by_relevance(
        _read_documents(spark, dataset), query, RELEVANCE_WEIGHTS, output_fields, size
    )


def _search_documents(
    spark: SparkSession, dataset: str, where: str, *output_fields: str
) -> DataFrame:
    """Return the documents matching a filter, reading only the cells of the filter and output fields.

    If the filter matches an all-null document, all cells are read so that documents lacking those fields are found too.
    """
    null_df = spark.range(1).select(
        *(
            F.lit(None).cast(field.column_type).alias(field.name)
            for field in EVENT_MAPPING
        )
    )
    referenced_names = {*output_fields, *re.findall(r"\w+", where.lower())}
    if "row_key" in referenced_names or not null_df.where(where).isEmpty():
        return _read_documents(spark, dataset).where(where)
    return _read_documents(
        spark, dataset, *(name for name in null_df.columns if name in referenced_names)
    ).where(where)


def _read_documents(spark: SparkSession, dataset: str, *fields: str) -> DataFrame:
    """Read all documents or, if `fields` is given, only those with at least one of them, skipping all other cells."""
    mapping = documents.mapped_fields(*fields) if fields else EVENT_MAPPING
    return documents.documents(read_export(spark, dataset, "event_store"), mapping)
