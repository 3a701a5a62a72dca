"""Detect license texts and notices using MinHash LSH over sliding windows and exact containment, all in the JVM.

Templates are grouped into scales, each covering the lengths between two powers of two, and documents are split into
sliding windows sized for each scale. A window has at most three times as many shingles as a template of its scale, so
the containment threshold gives a lower bound on Jaccard similarity, which determines the number of LSH bands.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import named_struct, with_columns_computed_once
from saltwing.llm.inputs import normalize_text, prepare_texts
from saltwing.llm.skew import SkewAwareLookup
from saltwing.sources.workspace import checkpoint_to_shared_dir

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Worst-case probability that a template and a window containing it do not collide in any band.
FALSE_NEGATIVE_RATE = 1e-4
ROWS_PER_BAND = 2

# A window spans three strides and a template one to two, so every occurrence fits entirely within some window.
_WINDOW_STRIDES = 3

_SCALE_COLUMNS = ["width", "stride"]


def jaccard_lower_bound(min_containment: float) -> float:
    """Return the minimum Jaccard similarity of a template and a window containing this fraction of its shingles."""
    return min_containment / (_WINDOW_STRIDES + 1 - min_containment)


def required_band_count(min_containment: float, false_negative_rate: float) -> int:
    return math.ceil(
        math.log(false_negative_rate)
        / math.log1p(-(jaccard_lower_bound(min_containment) ** ROWS_PER_BAND))
    )


def find_licenses(
    docs: DataFrame,
    templates: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    false_negative_rate: float = FALSE_NEGATIVE_RATE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the best match per `doc_id` and `license`, with `containment` and 0-based `first_word` and `last_word`.

    `templates` has the columns `license` and `text`, with any number of variants per license. A template matches when
    a window contains at least `min_containment` of its distinct five-word shingles; templates under five words must
    appear in full. Words are case-insensitive runs of letters and digits. Related licenses share much of their text,
    so a match is suppressed by an overlapping match with a higher score; ties are all kept.

    Documents are scanned in full. Null or empty texts and templates never match, nor do templates with a null
    license. Rows with duplicate or null ids are searched independently and their results are aggregated by id.
    """
    if not (0 < min_containment <= 1 and 0 < false_negative_rate < 1):
        raise ValueError(
            "containment must be above 0 and at most 1, and the chance of a miss between 0 and 1"
        )
    template_lookup = SkewAwareLookup(_shingle_templates(templates))
    # Safe to collect: there are at most five distinct widths.
    widths = sorted(
        row.width for row in template_lookup.table.select("width").distinct().collect()
    ) or [SHINGLE_WORDS]
    shingles = template_lookup.table.select(
        "template", *_SCALE_COLUMNS, F.explode("wanted").alias("shingle")
    )
    vocabulary = SkewAwareLookup(shingles.select("shingle", *_SCALE_COLUMNS).distinct())
    windows = checkpoint_to_shared_dir(
        _build_sliding_windows(
            prepare_texts(docs, id_col, text_col), vocabulary, widths
        )
    )

    # Boilerplate repeats, so deduplicate windows by content hash to look up and verify each only once.
    distinct_windows = checkpoint_to_shared_dir(
        windows.select("content", *_SCALE_COLUMNS, "held").dropDuplicates(["content"])
    )
    candidates = _find_lsh_candidates(
        distinct_windows,
        template_lookup.table,
        required_band_count(min_containment, false_negative_rate),
    )
    verified = (
        template_lookup.join(
            candidates.join(distinct_windows.select("content", "held"), "content"),
            ["template"],
            "content",
        )
        .withColumns(
            {
                "shared": F.size(F.array_intersect("held", "wanted")),
                "size": F.size("wanted"),
            }
        )
        .where(F.col("shared") / F.col("size") >= min_containment)
        .select("content", "template", "license", "shared", "size")
    )
    matches = SkewAwareLookup(verified).join(
        windows.drop("held"), ["content"], "doc_id"
    )
    return _suppress_overlapping_matches(
        _locate_best_matches(
            matches, SkewAwareLookup(shingles.select("template", "shingle"))
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _hash_shingle(position: Column, width: int) -> Column:
    """Hash `width` elements of `words` starting at `position`, or fewer at the end of the array."""
    return F.xxhash64(*(F.get("words", position + offset) for offset in range(width)))


def _shingle_templates(templates: DataFrame) -> DataFrame:
    """Deduplicate templates and compute each one's shingle set (`wanted`) and scale."""
    tokenized = templates.select(
        F.col("license").cast("string"), _words(normalize_text("text")).alias("words")
    ).distinct()
    num_shingles = F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1))
    shingles = F.transform(
        F.sequence(F.lit(0), num_shingles - 1),
        lambda position: _hash_shingle(position, SHINGLE_WORDS),
    )
    return tokenized.where("license IS NOT NULL AND size(words) > 0").select(
        F.xxhash64("license", "words").alias("template"),
        "license",
        F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("width"),
        F.pow(2, F.length(F.bin(num_shingles)) - 1).cast("int").alias("stride"),
        F.array_distinct(shingles).alias("wanted"),
    )


def _build_sliding_windows(
    texts: DataFrame, vocabulary: SkewAwareLookup, widths: Sequence[int]
) -> DataFrame:
    """Build overlapping windows for each scale, with their `hits`, shingle set (`held`) and its hash (`content`).

    Shingles absent from every template of a scale cannot contribute to containment. Filtering them during the scan
    reduces the shuffle size and can only increase a window's similarity to the templates it contains.
    """
    tokenized = with_columns_computed_once(
        texts, version=F.xxhash64("text"), words=_words(F.col("text"))
    ).where("size(words) > 0")
    positions = tokenized.withColumn(
        "position", F.explode(F.sequence(F.lit(0), F.size("words") - 1))
    )
    shingle_structs = (
        named_struct(
            width=F.lit(width), shingle=_hash_shingle(F.col("position"), width)
        )
        for width in widths
    )
    shingles = positions.select(
        "doc_id", "version", "position", F.inline(F.array(*shingle_structs))
    )
    hits = vocabulary.join(shingles, ["shingle", "width"], "doc_id")
    last_window = F.floor(F.col("position") / F.col("stride"))
    windows = (
        hits.withColumn(
            "window",
            F.explode(F.sequence(last_window - (_WINDOW_STRIDES - 1), last_window)),
        )
        .groupBy("doc_id", "version", *_SCALE_COLUMNS, "window")
        .agg(F.collect_set(F.struct("position", "shingle")).alias("hits"))
        .withColumn("held", F.sort_array(F.array_distinct("hits.shingle")))
    )
    return windows.withColumn("content", F.xxhash64(*_SCALE_COLUMNS, "held"))


def _find_lsh_candidates(
    distinct_windows: DataFrame, templates: DataFrame, num_bands: int
) -> DataFrame:
    """Return same-scale (`content`, `template`) pairs whose MinHash signatures collide in at least one band."""

    def hash_to_buckets(df: DataFrame, id_col: str, shingles_col: str) -> DataFrame:
        def compute_minhash(band_row: int) -> Column:
            return F.array_min(
                F.transform(
                    shingles_col,
                    lambda shingle: F.xxhash64(shingle, "band", F.lit(band_row)),
                )
            )

        banded = df.withColumn(
            "band", F.explode(F.sequence(F.lit(1), F.lit(num_bands)))
        )
        return banded.select(
            id_col,
            F.xxhash64(
                *_SCALE_COLUMNS, "band", *map(compute_minhash, range(ROWS_PER_BAND))
            ).alias("bucket"),
        )

    index = SkewAwareLookup(hash_to_buckets(templates, "template", "wanted"))
    collisions = index.join(
        hash_to_buckets(distinct_windows, "content", "held"), ["bucket"], "content"
    )
    return collisions.select("content", "template").distinct()


def _locate_best_matches(
    matches: DataFrame, template_shingles: SkewAwareLookup
) -> DataFrame:
    """Return the best `match` per text and template, scored by `fit`: matched shingles minus missing shingles."""
    hits = matches.select("*", F.inline("hits")).drop("hits")
    spans = (
        template_shingles.join(hits, ["template", "shingle"], "doc_id")
        .groupBy("doc_id", "version", "template", "window", "license", "shared", "size")
        .agg(
            F.min("position").alias("first_word"),
            F.max(F.col("position") + F.col("width") - 1).alias("last_word"),
        )
    )
    match = F.expr(
        "struct(2 * shared - size AS fit, -first_word AS earliness, -last_word AS brevity,"
        " license, shared / size AS containment, first_word, last_word)"
    )
    return spans.groupBy("doc_id", "version", "template").agg(
        F.max(match).alias("match")
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Drop matches mostly covered by a higher-scoring match. Each text has at most one match per template."""

    def should_keep(match: Column) -> Column:
        def is_suppressed_by(other: Column) -> Column:
            overlap = F.least(match.last_word, other.last_word) - F.greatest(
                match.first_word, other.first_word
            )
            return (other.fit > match.fit) & (
                2 * overlap >= match.last_word - match.first_word
            )

        return ~F.exists("matches", is_suppressed_by)

    matches_by_text = matches.groupBy("doc_id", "version").agg(
        F.collect_list("match").alias("matches")
    )
    filtered_matches = matches_by_text.select(
        "doc_id", F.explode(F.filter("matches", should_keep)).alias("match")
    )
    best_matches = filtered_matches.groupBy("doc_id", "match.license").agg(
        F.max("match").alias("match")
    )
    return best_matches.select(
        "doc_id", "license", "match.containment", "match.first_word", "match.last_word"
    )
