"""Near-duplicate text detection using SimHash and an inverted index over fingerprint bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saltwing.functions.columns import quote_identifier
from saltwing.llm.arrays import sizes_to_offsets, sizes_to_segment_ids, run_bounds
from saltwing.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from saltwing.llm.inputs import normalize_id, prepare_texts
from saltwing.llm.skew import SkewAwareLookup, compare_in_tiles
from saltwing.sources.key_sets import KeySet
from saltwing.sources.workspace import checkpoint_to_shared_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# Approximate maximum number of fingerprints from one bucket that are indexed together.
TILE_ROWS = 1024

_BYTES = 8

# Number of shingles processed per batch when counting bits for a long text.
_SHINGLE_BATCH_SIZE = 65_535


def compute_fingerprints(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and 64-bit `fingerprint`: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle is counted. A
    text with too few words forms a single shingle, and a null or blank text has fingerprint zero.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = b"".join(
                _compute_simhash(text.as_buffer().to_pybytes(), shingle_words)
                for text in batch["text"]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": np.frombuffer(fingerprints, "<i8"),
                }
            )

    return prepare_texts(docs_df, id_col, text_col).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def fingerprint_components(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Add `component_id`, the smallest id reachable through fingerprints within Hamming distance `max_distance`.

    The result is exact and has one row per input row, including duplicates. A row with a null id or fingerprint has
    no edges, and its component is its own id. Fingerprints are deduplicated before they are compared.
    """
    if not 0 <= max_distance <= _BYTES - 3:
        raise ValueError(f"the distance must be from 0 to {_BYTES - 3} bits")
    fingerprints_df = checkpoint_to_shared_dir(
        fingerprints_df.select("doc_id", "fingerprint")
    )
    distinct_df = checkpoint_to_shared_dir(
        fingerprints_df.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    components_df = connected_components(
        _find_near_duplicate_edges(distinct_df, max_distance, tile_rows)
    )
    duplicates_df = distinct_df.join(components_df, "node", "left").where(
        "copies > 1 OR component_id IS NOT NULL"
    )
    component_lookup = SkewAwareLookup(
        duplicates_df.select(
            "fingerprint", F.least("node", "component_id").alias("least")
        )
    )
    component_id = F.when(
        F.col("doc_id").isNotNull(), F.least("doc_id", "least")
    ).alias("component_id")
    return component_lookup.join(
        fingerprints_df, ["fingerprint"], "doc_id", "left"
    ).select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each connected component, preserving all columns.

    Null and empty texts are duplicates of each other. Rows that share an id are treated as one document, represented
    by the row whose text sorts first. Rows with a null id are always kept.
    """
    components_df = fingerprint_components(
        compute_fingerprints(docs_df, shingle_words, id_col, text_col), max_distance
    )
    id_stats_df = (
        components_df.dropna()
        .groupBy("doc_id")
        .agg(F.min("component_id").alias("least"), F.count("*").alias("rows"))
    )
    duplicates_df = checkpoint_to_shared_dir(
        id_stats_df.where("least < doc_id OR rows > 1")
    )
    keyed_df = docs_df.select(
        normalize_id(id_col).alias("doc_id"), F.struct("*").alias("doc")
    )
    deduplicated_df = KeySet(duplicates_df.select("doc_id")).exclude(keyed_df)
    repeated_ids = KeySet(duplicates_df.where("least = doc_id").select("doc_id"))
    if repeated_ids.count:
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(f"doc.{quote_identifier(text_col)}")
        )
        deduplicated_df = deduplicated_df.unionByName(
            repeated_ids.select(keyed_df)
            .withColumn("place", row_number)
            .where("place = 1")
            .drop("place")
        )
    return deduplicated_df.select("doc.*")


def anchor_masks(min_matches: int, width: int) -> list[int]:
    """Return bit masks of `width` bytes each, such that any `min_matches` byte positions fully contain some mask."""
    coverage = {
        anchor: {
            positions
            for positions in combinations(range(_BYTES), min_matches)
            if set(anchor) <= set(positions)
        }
        for anchor in combinations(range(_BYTES), width)
    }
    # By the pigeonhole principle, one of these groups must contain at least `width` matching positions.
    groups = np.array_split(range(_BYTES), (min_matches - 1) // (width - 1))
    pigeonhole_anchors = [
        anchor for group in groups for anchor in combinations(group.tolist(), width)
    ]
    greedy_anchors, uncovered = [], set().union(*coverage.values())
    while uncovered:
        greedy_anchors.append(
            max(coverage, key=lambda anchor: len(coverage[anchor] & uncovered))
        )
        uncovered -= coverage[greedy_anchors[-1]]
    return [
        int.from_bytes(
            bytes(0xFF * (position in anchor) for position in range(_BYTES)),
            "little",
            signed=True,
        )
        for anchor in min(pigeonhole_anchors, greedy_anchors, key=len)
    ]


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(len(batch), -1)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return edges that form the same connected components as the full set of near-duplicate pairs.

    Near duplicates match in at least 8 - `max_distance` byte positions. A single global index would have only 2,048
    posting lists, each growing with the corpus, so the index is sharded by anchor: the bytes selected by a mask. Every
    near-duplicate pair shares at least one anchor. Anchor width keeps the lists short and does not affect the result.
    """
    min_matches = _BYTES - max_distance
    width = min(min_matches - 1, 3 if distinct_df.count() < 256**4 else 4)
    masks = F.array(
        *(F.lit(mask).cast("long") for mask in anchor_masks(min_matches, width))
    )
    exploded_df = distinct_df.select(
        "node", "fingerprint", F.explode(masks).alias("mask")
    )
    anchored_df = exploded_df.withColumn(
        "anchor", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )

    def compare_tiles(tiles: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        fingerprints = tiles["fingerprint"].to_numpy()
        left, right, match_counts = _count_matching_bytes(
            fingerprints,
            tiles["mask"].to_numpy(),
            sizes_to_segment_ids(np.diff(bounds)),
        )
        is_candidate = width + match_counts >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        is_near_duplicate = (
            np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        return spanning_edges(
            tiles["node"].to_numpy(), left[is_near_duplicate], right[is_near_duplicate]
        )

    return compare_in_tiles(
        anchored_df, ["anchor", "mask"], tile_rows, compare_tiles, EDGE_SCHEMA
    )


def _count_matching_bytes(
    fingerprints: np.ndarray, masks: np.ndarray, tile_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the row pairs in each tile that match in a byte position outside their anchor, with their match counts."""
    rows, positions = np.nonzero(masks.view(np.uint8).reshape(-1, _BYTES) == 0)
    keys = (tile_ids[rows] * _BYTES + positions) * 256 + fingerprints.view(
        np.uint8
    ).reshape(-1, _BYTES)[rows, positions]
    order = np.argsort(keys, kind="stable")
    postings = rows[order]
    list_bounds = run_bounds(keys[order])
    # Pair each posting with every later posting in the same list.
    successor_counts = (
        np.repeat(list_bounds[1:], np.diff(list_bounds)) - np.arange(len(postings)) - 1
    )
    left = sizes_to_segment_ids(successor_counts)
    right = left + 1 + np.arange(len(left)) - sizes_to_offsets(successor_counts)[left]
    pairs, match_counts = np.unique(
        postings[left] * len(fingerprints) + postings[right], return_counts=True
    )
    return *np.divmod(pairs, len(fingerprints)), match_counts
