"""Search over event documents: facets, sorted pagination, term matching and relevance ranking."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.functions.text import (
    WORD_CHARACTERS,
    count_phrase_occurrences,
    word_count,
)
from saltwing.operators.ordering import with_position
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Standard BM25 parameters: term frequency saturation (k1) and document length normalisation (b).
BM25_SATURATION = 1.2
BM25_LENGTH_PENALTY = 0.75

# Boost the event name, since a match there is more informative than one in the diagnostic text.
RELEVANCE_WEIGHTS = {"event_name": 2.0, "lds_data": 1.0}


def tokenise_query(query: str) -> list[str]:
    """Split a query into lowercase terms."""
    terms = [term.lower() for term in re.findall(f"[{WORD_CHARACTERS}]+", query)]
    if not terms:
        raise ValueError(f"the query {query!r} has no words")
    return terms


def count_facets(
    docs: DataFrame, fields: Sequence[str], weight: Column | None = None
) -> DataFrame:
    """Count the `documents` for each non-null value of each field, optionally weighted by `weight`."""
    stack_args = [
        arg for name in fields for arg in (F.lit(name), F.col(name).cast("string"))
    ]
    facet_values = docs.select(
        F.stack(F.lit(len(fields)), *stack_args).alias("field", "facet_value"),
        (F.lit(1) if weight is None else weight).alias("weight"),
    ).where("facet_value IS NOT NULL")
    return facet_values.groupBy("field", "facet_value").agg(
        F.sum("weight").alias("documents")
    )


def rank_facets(hits: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rank each field's facet values by descending hit count, breaking ties in byte order."""
    counts = count_facets(hits, fields).withColumn("rarity", -F.col("documents"))
    ranked = with_position(counts, ["field"], ["rarity", "facet_value"])
    return ranked.select(
        "field", "facet_value", F.col("documents").alias("hits"), "position"
    )


def get_first_page(
    hits: DataFrame, order_cols: Sequence[Column], page_size: int = 100
) -> DataFrame:
    """Return the first page of hits with their `position` and the search's `total_hits`. The order must have no ties."""
    total_hits = hits.agg(F.count("*")).scalar()
    # The unpartitioned window is safe because it runs after the limit.
    position = F.row_number().over(Window.orderBy(*order_cols))
    return (
        hits.orderBy(*order_cols)
        .limit(page_size)
        .select(position.alias("position"), "*", total_hits.alias("total_hits"))
    )


def match_all_terms(docs: DataFrame, field: str, query: str) -> DataFrame:
    """Return the documents whose `field` contains every query term.

    Adds `words` (the field's word count), `matches` (the number of query term occurrences) and `phrase` (whether the
    terms appear consecutively in query order).
    """
    text, terms = F.col(field), tokenise_query(query)
    term_counts = [count_phrase_occurrences(text, term) for term in sorted(set(terms))]
    hits = docs.where(reduce(and_, (count > 0 for count in term_counts)))
    is_phrase = count_phrase_occurrences(text, *terms) > 0
    return hits.withColumns(
        {"words": word_count(text), "matches": sum(term_counts), "phrase": is_phrase}
    )


def rank_by_relevance(
    docs: DataFrame,
    query: str,
    field_weights: Mapping[str, float],
    output_cols: Sequence[str] = (),
    page_size: int = 100,
) -> DataFrame:
    """Return the top matches for a free-text query by BM25 score. `field_weights` maps each searched field to its boost."""
    terms = sorted(set(tokenise_query(query)))
    weighted_texts = [
        (F.coalesce(name, F.lit("")), weight) for name, weight in field_weights.items()
    ]
    doc_length = sum(word_count(text) * weight for text, weight in weighted_texts)
    term_freqs = {
        f"_word{index}": sum(
            count_phrase_occurrences(text, term) * weight
            for text, weight in weighted_texts
        )
        for index, term in enumerate(terms)
    }
    # Checkpoint the lengths and term frequencies so the text is read only once for both corpus statistics and scoring.
    doc_stats = checkpoint_to_shared_dir(
        docs.select(
            key_hex("id"),
            *output_cols,
            doc_length.alias("_length"),
            *(freq.alias(name) for name, freq in term_freqs.items()),
        )
    )
    doc_count, mean_length, *doc_freqs = doc_stats.agg(
        F.count("*"),
        F.avg("_length"),
        *(F.count_if(F.col(name) > 0) for name in term_freqs),
    ).first()
    relative_length = F.col("_length") / (mean_length or 1)
    score = sum(
        _bm25_term_score(F.col(name), relative_length, doc_freq, doc_count)
        for name, doc_freq in zip(term_freqs, doc_freqs)
    )
    matched_term_count = sum((F.col(name) > 0).cast("int") for name in term_freqs)
    hits = doc_stats.select(
        "id",
        *output_cols,
        matched_term_count.alias("matched_words"),
        score.alias("score"),
    ).where("matched_words > 0")
    return get_first_page(hits, [F.desc("score"), F.asc("id")], page_size)


def _bm25_term_score(
    term_freq: Column, relative_length: Column, doc_freq: int, doc_count: int
) -> Column:
    """Return the BM25 score contribution of a term that appears in `doc_freq` of `doc_count` documents."""
    idf = math.log1p((doc_count - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = BM25_SATURATION * (
        1 - BM25_LENGTH_PENALTY + BM25_LENGTH_PENALTY * relative_length
    )
    return idf * (BM25_SATURATION + 1) * term_freq / (term_freq + length_norm)
