"""Pack documents into training sequences of several context sizes.

The method follows Yao et al., "Hierarchical Balance Packing" (2025): short documents go into short windows, where
attention is cheap, unused space in long windows is filled from the shorter tiers, and sequences of similar cost are
batched together to balance load across devices.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.llm.arrays import sizes_to_offsets, flatten_lists, run_bounds
from saltwing.llm.inputs import prepare_texts
from saltwing.llm.tokenizing import BlockTokenizer
from saltwing.session import MAX_PARTITIONS, SHUFFLE_PARTITIONS
from saltwing.sources.key_sets import KeySet
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Target text size of a packing pool. A fixed per-document overhead bounds the number of documents in a pool.
POOL_BYTES = 16 << 20
_DOCUMENT_OVERHEAD_BYTES = 256

# Duplicates of a row stay in one pool unless they exceed this fraction of the pool size.
_DUPLICATE_FRACTION = 1 / 8

# Pools are assigned round-robin to the session's shuffle partitions, or to more tasks if each would exceed this count.
_POOLS_PER_TASK = 16

# Number of candidate chunks to try, longest first, when searching for a pair that fills a gap exactly.
_LOOKAHEAD = 16

_PLACEMENT_COLUMNS = (
    "doc",
    "start",
    "length",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "device",
)
_CHUNK_SCHEMA = (
    "doc_id long, start long, length long, sequence_id long, offset long, window long, step_id long, device long, "
    "doc_tokens long, tokens binary"
)


@dataclass(frozen=True)
class ContextTiers:
    """Context sizes in ascending order. In each step, every device processes `device_tokens` at one context size."""

    windows: tuple[int, ...] = (128, 256, 512, 1024)
    devices: int = 8
    device_tokens: int = 4096

    def __post_init__(self) -> None:
        if not self.windows or any(
            shorter >= longer for shorter, longer in pairwise((0, *self.windows))
        ):
            raise ValueError("windows must be positive and ascending")
        if min(self.devices, self.device_tokens) < 1 or any(
            self.device_tokens % window for window in self.windows
        ):
            raise ValueError(
                "there must be a device, and its tokens must be a multiple of every window"
            )

    def route(self, length: int) -> int:
        """Return the smallest window that fits a chunk of this length."""
        return self.windows[bisect_left(self.windows, length)]

    def per_step(self, window: int) -> int:
        return self.devices * self.device_tokens // window


class _Chunk(NamedTuple):
    length: int
    doc: int = -1
    start: int = 0


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: ContextTiers = ContextTiers(),
    pool_bytes: int = POOL_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents, append `eos_id` to each, and assign every token to exactly one chunk of one sequence.

    Returns one row per chunk: its `doc_id`, its `start` and `length` within the document's `doc_tokens`, its `tokens`
    as little-endian 32-bit integers, and its `offset` in sequence `sequence_id`. That sequence has size `window` and
    is assigned to `device` in training step `step_id`. Sequence and step ids are unique but not consecutive.

    A single shuffle hash-partitions the documents into pools. This mixes the sources for training and makes the
    result independent of input order and cluster configuration. All but the last sequence and step of a pool are
    exactly full. Null or empty texts produce only the EOS token, and long texts are split. Duplicate rows and rows
    with null ids are packed normally, across multiple pools if numerous. Empty input produces no chunks.
    """
    tokenizer = BlockTokenizer(tokenizer_path)

    def pack_pools(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool_id, pool_batches in groupby(
            _split_batches_by_pool(batches), key=lambda batch: batch["pool"][0].as_py()
        ):
            sequence_ids = count(pool_id << 32)
            step_ids = count(pool_id << 32)
            for block in _rebatch_pool(pool_batches, 2 * pool_bytes):
                sizes, token_ids = flatten_lists(tokenizer.encode(block["text"]))
                placements = np.array(
                    list(_compute_placements(sizes + 1, tiers, sequence_ids, step_ids)),
                    np.int64,
                )
                yield _pieces(
                    block["doc_id"],
                    sizes + 1,
                    np.insert(token_ids, sizes_to_offsets(sizes)[1:], eos_id),
                    placements,
                )

    return _partition_into_pools(
        prepare_texts(docs, id_col, text_col), pool_bytes
    ).mapInArrow(pack_pools, _CHUNK_SCHEMA)


def assemble_sequences(chunks: DataFrame, pad_id: int) -> DataFrame:
    """Return one training row per sequence, with its `tokens` padded to the window size and its `piece_lengths`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "length", "tokens"))
    ).alias("parts")
    group_cols = ["step_id", "device", "sequence_id", "window"]
    tokens = F.aggregate(
        "parts.tokens", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    padded = F.rpad(
        tokens, (4 * F.col("window")).cast("int"), F.lit(pad_id.to_bytes(4, "little"))
    )
    sequences = chunks.groupBy(*group_cols).agg(sorted_chunks)
    return sequences.select(
        *group_cols,
        padded.alias("tokens"),
        F.col("parts.length").alias("piece_lengths"),
    )


def _partition_into_pools(texts: DataFrame, pool_bytes: int) -> DataFrame:
    """Add `weight` and `pool` columns, colocate each pool in one partition, and sort it deterministically."""
    df = texts.withColumns(
        {
            "weight": F.octet_length("text") + _DOCUMENT_OVERHEAD_BYTES,
            "draw": F.xxhash64("doc_id", "text"),
        }
    )
    is_hot_key = (F.count("*") > 1) & (
        F.sum("weight") > _DUPLICATE_FRACTION * pool_bytes
    )
    bytes_per_key = df.groupBy("draw").agg(
        F.when(is_hot_key, F.col("draw")).alias("heavy"),
        F.sum("weight").alias("weight"),
    )
    summary = checkpoint_to_shared_dir(
        bytes_per_key.groupBy(F.col("heavy").alias("draw")).agg(
            F.sum("weight").alias("weight")
        )
    )
    total_bytes, num_hot_keys = summary.agg(F.sum("weight"), F.count("draw")).first()
    num_pools = max(1, math.ceil((total_bytes or 0) / pool_bytes))
    num_partitions = max(
        int(texts.sparkSession.conf.get(SHUFFLE_PARTITIONS)),
        min(num_pools // _POOLS_PER_TASK, MAX_PARTITIONS),
    )
    if num_hot_keys:
        hot_keys = KeySet(summary.select("draw").dropna())
        df = hot_keys.exclude(df).unionByName(
            _salt_duplicates(hot_keys.select(df), num_partitions)
        )
    pooled = df.select(
        "doc_id",
        "text",
        "weight",
        F.pmod("draw", F.lit(num_pools)).cast("int").alias("pool"),
    )
    return pooled.repartitionById(
        min(num_pools, num_partitions), "pool"
    ).sortWithinPartitions("pool", "doc_id", "text")


def _salt_duplicates(duplicates: DataFrame, num_partitions: int) -> DataFrame:
    """Salt the `draw` hash of each duplicate. Identical rows are counted, then regenerated and numbered in parallel."""
    range_start = F.col("first")
    num_copies = F.col("count")
    range_size = F.ceil(F.sqrt("count"))
    counts = duplicates.groupBy(*duplicates.columns).count()
    salt_ranges = counts.withColumn(
        "first", F.explode(F.sequence(F.lit(0), num_copies - 1, range_size))
    )
    salt = F.explode(
        F.sequence(range_start, F.least(range_start + range_size, num_copies) - 1)
    )
    salted = salt_ranges.repartition(num_partitions, "draw", "first").withColumn(
        "number", salt
    )
    return salted.withColumn("draw", F.xxhash64("draw", "number")).select(
        *duplicates.columns
    )


def _split_batches_by_pool(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[start:stop]
            for start, stop in pairwise(run_bounds(batch["pool"].to_numpy()))
        )


def _rebatch_pool(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a pool as one block, or as blocks of about `target_bytes` if long or duplicate rows make it larger."""
    buffer, block_id, total_bytes = [], 0, 0
    for batch in batches:
        byte_offsets = total_bytes + sizes_to_offsets(batch["weight"].to_numpy())
        block_ids = byte_offsets[:-1] // target_bytes
        total_bytes = byte_offsets[-1]
        for start, stop in pairwise(run_bounds(block_ids)):
            if block_ids[start] != block_id:
                yield pa.concat_batches(buffer)
                buffer, block_id = [], block_ids[start]
            buffer.append(batch[start:stop])
    yield pa.concat_batches(buffer)


def _compute_placements(
    doc_lengths: np.ndarray,
    tiers: ContextTiers,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple[int, ...]]:
    """Pack documents of the given lengths and yield the `_PLACEMENT_COLUMNS` values for each chunk."""
    max_window = tiers.windows[-1]
    pending = sorted(
        _Chunk(min(max_window, length - start), doc_index, start)
        for doc_index, length in enumerate(doc_lengths.tolist())
        for start in range(0, length, max_window)
    )
    for window in reversed(tiers.windows):
        sequences = _pack_tier(pending, window, tiers)
        for step, step_id in zip(
            _balance_steps(sequences, tiers.per_step(window), tiers.devices), step_ids
        ):
            for (device, sequence), sequence_id in zip(step, sequence_ids):
                offset = 0
                for chunk in sequence:
                    yield chunk.doc, chunk.start, chunk.length, sequence_id, offset, window, step_id, device
                    offset += chunk.length


def _pack_tier(
    pending: list[_Chunk], window: int, tiers: ContextTiers
) -> list[list[_Chunk]]:
    """Pack sequences until this tier has no pending chunks and its last step is full, or no chunks remain."""
    sequences = []
    while pending and (
        tiers.route(pending[-1].length) == window
        or len(sequences) % tiers.per_step(window)
    ):
        sequence = [pending.pop()]
        gap = window - sequence[0].length
        while gap and pending:
            sequence.append(_take_filler(pending, gap))
            gap -= sequence[-1].length
        sequences.append(sequence)
    return sequences


def _take_filler(pending: list[_Chunk], gap: int) -> _Chunk:
    """Pop the best-fit chunk for a gap from this or a shorter tier, splitting a chunk only if none fits."""
    num_candidates = bisect_left(pending, _Chunk(gap + 1))
    if not num_candidates:
        chunk = pending.pop(0)
        insort(pending, _Chunk(chunk.length - gap, chunk.doc, chunk.start + gap))
        return chunk._replace(length=gap)
    for index in reversed(range(max(0, num_candidates - _LOOKAHEAD), num_candidates)):
        remaining = gap - pending[index].length
        complement_index = bisect_left(pending, _Chunk(remaining), hi=index)
        if (
            not remaining
            or complement_index < index
            and pending[complement_index].length == remaining
        ):
            return pending.pop(index)
    return pending.pop(num_candidates - 1)


def _balance_steps(
    sequences: list[list[_Chunk]], sequences_per_step: int, num_devices: int
) -> Iterator[list[tuple[int, list[_Chunk]]]]:
    """Group sequences of similar attention cost into steps and assign them to the least-loaded devices first."""
    sequences_by_cost = sorted(
        (
            (sum(chunk.length**2 for chunk in sequence), sequence)
            for sequence in sequences
        ),
        reverse=True,
    )
    for step_start in range(0, len(sequences_by_cost), sequences_per_step):
        loads, step = [0] * num_devices, []
        for start in range(step_start, step_start + sequences_per_step, num_devices):
            devices_by_load = sorted(range(num_devices), key=loads.__getitem__)
            for device, (cost, sequence) in zip(
                devices_by_load, sequences_by_cost[start : start + num_devices]
            ):
                loads[device] += cost
                step.append((device, sequence))
        yield step


def _pieces(
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    token_ids: np.ndarray,
    placements: np.ndarray,
) -> pa.RecordBatch:
    """Build chunk rows sorted by document and start, so that they map to consecutive slices of `token_ids`."""
    columns = dict(
        zip(
            _PLACEMENT_COLUMNS,
            placements[np.lexsort((placements[:, 1], placements[:, 0]))].T,
        )
    )
    doc_indices = columns.pop("doc")
    offsets = pa.py_buffer((4 * sizes_to_offsets(columns["length"])).astype(np.int32))
    tokens = pa.Array.from_buffers(
        pa.binary(),
        len(doc_indices),
        [None, offsets, pa.py_buffer(token_ids.astype("<i4", copy=False))],
    )
    doc_tokens = doc_lengths[doc_indices].astype(np.int64)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            **columns,
            "doc_tokens": doc_tokens,
            "tokens": tokens,
        }
    )
