"""Near-duplicate detection for embeddings using random-hyperplane LSH (Charikar, 2002) and exact cosine similarity.

Each vector is sketched by the signs of 256 random projections, and each hash table buckets it by a subset of those
bits. Only the 32-byte sketches are replicated to all tables. A full vector is shuffled only to the buckets where it
collided with a similar sketch, so shuffle size is nearly independent of the vector dimension.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.llm.arrays import flatten_lists, group_indices_by_key, build_list_array
from saltwing.llm.components import connected_components, local_connected_components
from saltwing.llm.inputs import prepare_vectors
from saltwing.llm.skew import NO_CLIQUE, SkewAwareLookup, compare_in_tiles
from saltwing.sources.key_sets import broadcast_if_small
from saltwing.sources.workspace import checkpoint_to_shared_dir

MIN_COSINE = 0.95

# Probability of missing a pair right at the similarity threshold. It is far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-4

# Approximate maximum number of vectors from one bucket that a task compares.
TILE_ROWS = 1024

# Target average bucket size, which determines the signature width, and the minimum signature width.
_BUCKET_ROWS = 256
_MIN_SIGNATURE_BITS = 8

# Number of the first table's largest buckets to search for cliques, and the approximate sample size per bucket.
_NUM_CENTRES = 256
_CENTRE_VECTORS = 31

_SKETCH_BITS = 256
_BUCKET_KEY = ["signature", "table", "length"]


class LshConfig(NamedTuple):
    """LSH parameters: the per-table sketch bit `masks` and the maximum Hamming distance between similar sketches."""

    masks: np.ndarray
    max_differing: int
    seed: int

    @classmethod
    def fitting(
        cls,
        num_vectors: int,
        min_cosine: float = MIN_COSINE,
        false_negative_rate: float = FALSE_NEGATIVE_RATE,
        seed: int = 0,
    ) -> LshConfig:
        """Build a config that keeps buckets small for `num_vectors`, with the same false negative rate at any scale."""
        if not (0 < min_cosine <= 1 and 0 < false_negative_rate < 1):
            raise ValueError(
                "the cosine must be above 0 and at most 1, and the chance of a miss between 0 and 1"
            )
        bits = max(_MIN_SIGNATURE_BITS, (num_vectors // _BUCKET_ROWS).bit_length())
        flip_prob = math.acos(min_cosine) / math.pi
        # For each Hamming distance: its probability at the threshold, and the collision probability in a single table.
        splits = [
            (distance, _SKETCH_BITS - distance) for distance in range(_SKETCH_BITS + 1)
        ]
        distance_probs = np.array(
            [
                math.comb(_SKETCH_BITS, n) * flip_prob**n * (1 - flip_prob) ** matching
                for n, matching in splits
            ]
        )
        collision_probs = np.array(
            [
                math.comb(matching, bits) / math.comb(_SKETCH_BITS, bits)
                for _, matching in splits
            ]
        )
        num_tables = next(
            n
            for n in count(1)
            if distance_probs @ (1 - collision_probs) ** n <= 0.9 * false_negative_rate
        )
        selected_bits = np.tile(np.arange(_SKETCH_BITS) < bits, (num_tables, 1))
        masks = _pack_bits(np.random.default_rng(seed).permuted(selected_bits, axis=1))
        return cls(
            masks,
            int(
                np.searchsorted(distance_probs.cumsum(), 1 - 0.1 * false_negative_rate)
            ),
            seed,
        )

    def sketches(self, vectors: np.ndarray) -> np.ndarray:
        planes = np.random.default_rng([self.seed, vectors.shape[1]]).standard_normal(
            (vectors.shape[1], _SKETCH_BITS)
        )
        return _pack_bits(vectors @ planes > 0)


def find_near_duplicate_vectors(
    df: DataFrame,
    min_cosine: float = MIN_COSINE,
    lsh_config: LshConfig | None = None,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each `vec_id` with `n_links`, `component_id` (the minimum reachable id) and `kept` (true for that id).

    Two vectors are linked if LSH makes them a candidate pair and their double-precision cosine similarity is at least
    `min_cosine`. Vectors that are null, empty or zero, contain a null or non-finite element, or have no id are never
    linked and are kept. Vectors of different dimensions are never linked. For duplicate ids, the greatest vector is used.

    Identical vectors are hashed and compared once, and a large, dense cluster is verified against its centre rather
    than pairwise. Tasks count the remaining pairs and emit only enough edges to keep the components connected.
    """
    is_valid = F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
    vectors = checkpoint_to_shared_dir(
        prepare_vectors(df, id_col, vector_col).withColumn(
            "vector", F.when(is_valid, F.col("vector"))
        )
    )
    lsh_config = lsh_config or LshConfig.fitting(vectors.count(), min_cosine)
    deduplicated = (
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    unique_vectors = _with_cliques(
        checkpoint_to_shared_dir(_with_sketches(deduplicated, lsh_config)),
        lsh_config,
        min_cosine,
    )

    edges = checkpoint_to_shared_dir(
        _find_verified_edges(unique_vectors, lsh_config, min_cosine, tile_rows).union(
            _build_clique_edges(unique_vectors)
        )
    )
    components = connected_components(
        edges.where("lower < node").select("node", "lower")
    )
    linked_nodes = (
        unique_vectors.select("node", "copies")
        .join(edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .where("copies > 1 OR links > 0")
        .join(components, "node", "left")
        .selectExpr(
            "node", "copies - 1 + coalesce(links, 0) AS n_links", "component_id"
        )
    )
    canonical_ids = SkewAwareLookup(
        unique_vectors.where("copies > 1").select(
            "vector", F.col("node").alias("first_copy")
        )
    )
    members = canonical_ids.join(vectors, ["vector"], "vec_id", "left")
    members = members.select("vec_id", F.least("vec_id", "first_copy").alias("node"))
    component_id = F.least("node", "component_id")
    return (
        SkewAwareLookup(linked_nodes)
        .join(members, ["node"], "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _with_sketches(unique_vectors: DataFrame, lsh_config: LshConfig) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketches = np.empty((len(batch), _SKETCH_BITS // 64), np.int64)
            for _, indices in group_indices_by_key(flatten_lists(batch["vector"])[0]):
                sketches[indices] = lsh_config.sketches(
                    _rescale_vectors(batch["vector"].take(indices))
                )
            offsets = np.arange(len(batch) + 1) * sketches.shape[1]
            yield batch.append_column(
                "sketch", build_list_array(offsets, sketches.ravel())
            )

    input_schema = ", ".join(
        f"{name} {type_name}" for name, type_name in unique_vectors.dtypes
    )
    return unique_vectors.mapInArrow(
        sketch_batches, f"{input_schema}, sketch array<long>"
    ).withColumn("length", F.size("vector"))


def _explode_signatures(df: DataFrame, masks: np.ndarray) -> DataFrame:
    """Explode each row into one row per hash `table`, with its `signature` in that table."""
    masks_sql = ", ".join(
        f"array({', '.join(f'{word}L' for word in mask)})" for mask in masks
    )
    masked_sketch_sql = ", ".join(
        f"sketch[{word}] & mask[{word}]" for word in range(masks.shape[1])
    )
    per_table = df.selectExpr("*", f"posexplode(array({masks_sql})) AS (table, mask)")
    return per_table.selectExpr(
        "* EXCEPT (mask)", f"xxhash64({masked_sketch_sql}) AS signature"
    )


def _with_cliques(
    unique_vectors: DataFrame, lsh_config: LshConfig, min_cosine: float
) -> DataFrame:
    """Add a `clique` id for vectors within half the threshold angle of a centre, which are all pairwise similar.

    The choice of centres affects only how many pairs must be compared individually.
    """
    bucketed = _explode_signatures(unique_vectors, lsh_config.masks[:1])
    bucket_sizes = (
        bucketed.groupBy(*_BUCKET_KEY).count().where(F.col("count") >= _CENTRE_VECTORS)
    )
    largest_buckets = bucket_sizes.orderBy(F.desc("count"), *_BUCKET_KEY).limit(
        _NUM_CENTRES
    )
    sampled = bucketed.join(F.broadcast(largest_buckets), _BUCKET_KEY).where(
        F.pmod(F.xxhash64("node"), "count") < _CENTRE_VECTORS
    )
    sample = F.slice(F.sort_array(F.collect_list("vector")), 1, 2 * _CENTRE_VECTORS)
    samples = sampled.groupBy("count", *_BUCKET_KEY).agg(sample)
    sorted_samples = samples.toArrow().sort_by(
        [(name, "descending") for name in ("count", *_BUCKET_KEY)]
    )
    centres = [
        np.median(_l2_normalize(_rescale_vectors(sample.values)), axis=0)
        for sample in sorted_samples.columns[-1]
    ]
    centres = [
        _l2_normalize(centre) for centre in centres if np.linalg.norm(centre) > 0.5
    ]
    if not centres:
        return unique_vectors.withColumn("clique", F.lit(NO_CLIQUE))
    # The margin allows for floating-point rounding error.
    min_centre_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9

    def assign_cliques(vectors: pa.Array) -> pa.Array:
        cliques = np.full(len(vectors), NO_CLIQUE, np.int32)
        for length, indices in group_indices_by_key(flatten_lists(vectors)[0]):
            unit_vectors = _l2_normalize(_rescale_vectors(vectors.take(indices)))
            for clique_id, centre in reversed(list(enumerate(centres))):
                if len(centre) == length:
                    cliques[indices[unit_vectors @ centre >= min_centre_cosine]] = (
                        clique_id
                    )
        return pa.array(cliques)

    return checkpoint_to_shared_dir(
        unique_vectors.withColumn(
            "clique", F.arrow_udf(assign_cliques, "int")("vector")
        )
    )


def _build_clique_edges(unique_vectors: DataFrame) -> DataFrame:
    """Connect each `node` to its clique's minimum node, and count its `links` to rows within the clique."""
    members = unique_vectors.where(F.col("clique") != NO_CLIQUE)
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("lower"), F.sum("copies").alias("rows")
    )
    return members.join(F.broadcast(cliques), "clique").selectExpr(
        "node", "lower", "rows - copies AS links"
    )


def _find_candidate_buckets(
    unique_vectors: DataFrame, lsh_config: LshConfig, tile_rows: int
) -> DataFrame:
    """Return each `node` with the buckets where it first collides with a similar sketch outside its clique."""
    entries = _explode_signatures(
        unique_vectors.drop("vector", "copies"), lsh_config.masks
    )

    def is_similar(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        words = zip(
            *(_to_matrix(side["sketch"]).view(np.uint64).T for side in (left, right))
        )
        return (
            sum((np.bitwise_count(a[:, None] ^ b) for a, b in words), np.uint16(0))
            <= lsh_config.max_differing
        )

    def compare(tiles: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        match_counts = np.bincount(
            _find_first_collision_pairs(tiles, offsets, lsh_config, is_similar).ravel(),
            minlength=len(tiles),
        )
        return tiles.select(["node", *_BUCKET_KEY]).filter(match_counts > 0)

    schema = "node long, signature long, table int, length int"
    return compare_in_tiles(entries, _BUCKET_KEY, tile_rows, compare, schema).distinct()


def _find_verified_edges(
    unique_vectors: DataFrame, lsh_config: LshConfig, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return one row per tile and linked `node`, with its count of `links` to rows and its minimum reachable node."""

    def is_similar(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        a = _rescale_vectors(left["vector"])
        b = _rescale_vectors(right["vector"])
        return (
            a @ b.T / np.outer(np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1))
            >= min_cosine
        )

    def compare(tiles: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        left, right = _find_first_collision_pairs(
            tiles, offsets, lsh_config, is_similar
        )
        nodes = tiles["node"].to_numpy()
        copies = tiles["copies"].to_numpy()
        links = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        roots = nodes[local_connected_components(len(nodes), left, right)]
        return pa.record_batch(
            {"node": nodes, "lower": roots, "links": links.astype(np.int64)}
        ).filter(links > 0)

    candidates = checkpoint_to_shared_dir(
        _find_candidate_buckets(unique_vectors, lsh_config, tile_rows)
    )
    entries = unique_vectors.join(broadcast_if_small(candidates), ["node", "length"])
    return compare_in_tiles(
        entries, _BUCKET_KEY, tile_rows, compare, "node long, lower long, links long"
    )


def _find_first_collision_pairs(
    tiles: pa.RecordBatch,
    offsets: np.ndarray,
    lsh_config: LshConfig,
    is_similar: Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray],
) -> np.ndarray:
    """Return the similar row pairs in these tiles. A pair is emitted only for the first table in which it collides."""
    sides, tables, cliques = (
        tiles[name].to_numpy() for name in ("side", "table", "clique")
    )
    sketches = _to_matrix(tiles["sketch"])
    tile_pairs = [np.empty((2, 0), np.int64)]
    for start, stop in pairwise(offsets):
        if stop - start == 1:
            continue
        left, right = (
            start + np.flatnonzero(sides[start:stop] != other_side)
            for other_side in (2, 1)
        )
        if not (len(left) and len(right)):
            continue
        no_shared_clique = (cliques[left, None] != cliques[right]) | (
            cliques[right] == NO_CLIQUE
        )
        rows, columns = np.nonzero(
            no_shared_clique & is_similar(tiles.take(left), tiles.take(right))
        )
        pairs = np.stack([left[rows], right[columns]])[
            :, (rows < columns) | (sides[start] != 0)
        ]
        for mask in lsh_config.masks[: tables[start]]:
            if pairs.size:
                pairs = pairs[
                    :, ((sketches[pairs[0]] ^ sketches[pairs[1]]) & mask).any(axis=1)
                ]
        tile_pairs.append(pairs)
    return np.concatenate(tile_pairs, axis=1)


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view("<i8")


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def _to_matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _rescale_vectors(lists: pa.Array) -> np.ndarray:
    """Cast vectors to doubles and scale each by a power of two (exact) to avoid overflow or underflow when squaring."""
    vectors = _to_matrix(lists).astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
