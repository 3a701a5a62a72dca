"""Recover merge rules from a byte-level BPE vocabulary and apply them to batches of words."""

from __future__ import annotations

import base64
import heapq
import math
from collections.abc import Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from saltwing.llm.arrays import sizes_to_offsets, group_indices_by_key, build_list_array
from saltwing.llm.words import texts_to_buffers

_NO_TOKEN = -1


class Vocabulary(NamedTuple):
    """Token bytes indexed by rank, which is also the token id, and the merge rules that produce them.

    `parts` holds the pair that each token is merged from. `pair_keys` holds the same pairs as sorted keys, and
    `pair_ranks` holds the rank of the merged token for each key.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    parts: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a local tiktoken file with one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        if tokens_by_rank.keys() != set(range(len(tokens_by_rank))):
            raise ValueError(f"the ranks in {path} have gaps")
        return cls.of([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    @classmethod
    def of(cls, tokens: Sequence[bytes]) -> Vocabulary:
        """Recover merges from rank-ordered tokens. Every byte needs a token, and tokens must rank after their parts."""
        ranks = {token: rank for rank, token in enumerate(tokens)}
        byte_ids = np.array(
            [ranks.get(bytes([value]), _NO_TOKEN) for value in range(256)], np.int32
        )
        if _NO_TOKEN in byte_ids:
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        parts = np.array(
            [_find_final_merge(token, ranks) for token in tokens], np.int32
        )
        if np.any(
            (parts > np.arange(len(tokens))[:, None]) & ~np.isin(parts, byte_ids)
        ):
            raise ValueError(
                "the ranks are not an order of merges: a token comes before one of its parts"
            )
        merged_ids = np.flatnonzero(parts[:, 0] != _NO_TOKEN).astype(np.int32)
        keys = _pair_key(*parts[merged_ids].T)
        order = np.argsort(keys)
        # Append a maximal sentinel key so that binary search always returns a valid index.
        pair_keys = np.append(keys[order], np.iinfo(np.int64).max)
        pair_ranks = np.append(merged_ids[order], _NO_TOKEN)
        return cls(
            pa.array(tokens, pa.large_binary()), byte_ids, parts, pair_keys, pair_ranks
        )


def apply_merges(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token ids of each word. Words must be non-empty; those already in the vocabulary are not split."""
    offsets, data = texts_to_buffers(words)
    whole_word_ids = (
        pc.index_in(words.cast(pa.large_binary()), vocabulary.tokens)
        .fill_null(_NO_TOKEN)
        .to_numpy()
    )
    symbols = np.where(
        np.repeat(whole_word_ids == _NO_TOKEN, np.diff(offsets)),
        vocabulary.byte_ids[data],
        _NO_TOKEN,
    )
    symbols[offsets[:-1]] = np.maximum(symbols[offsets[:-1]], whole_word_ids)
    symbols = _MergeState(symbols, offsets, vocabulary).run()
    has_token = symbols != _NO_TOKEN
    return build_list_array(sizes_to_offsets(has_token)[offsets], symbols[has_token])


class _MergeState:
    """Words as linked lists of symbols, with an inverted index from each mergeable pair to its positions.

    The index is keyed by merge rank and uses lazy deletion: postings invalidated by a merge stay in the index and
    are discarded as stale when their rank is processed.
    """

    def __init__(
        self, symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ) -> None:
        self.vocabulary = vocabulary
        # Each word's first and last symbols link to a shared sentinel position that holds no token.
        sentinel = len(symbols)
        self.symbols = np.append(symbols, np.int32(_NO_TOKEN))
        self.before = np.arange(-1, sentinel, dtype=np.int32)
        self.after = np.arange(1, sentinel + 2, dtype=np.int32)
        self.before[offsets] = self.after[offsets - 1] = sentinel
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        self._post(np.arange(sentinel, dtype=np.int32))

    def run(self) -> np.ndarray:
        """Apply all merges in rank order and return the final symbol at each position."""
        while self.due:
            self._merge(heapq.heappop(self.due))
        return self.symbols[:-1]

    def _post(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at these positions."""
        keys = _pair_key(self.symbols[positions], self.symbols[self.after[positions]])
        pair_indices = np.searchsorted(self.vocabulary.pair_keys, keys)
        is_mergeable = self.vocabulary.pair_keys[pair_indices] == keys
        if not is_mergeable.any():
            return
        positions = positions[is_mergeable]
        for rank, indices in group_indices_by_key(
            self.vocabulary.pair_ranks[pair_indices[is_mergeable]]
        ):
            if rank not in self.index:
                heapq.heappush(self.due, rank)
            self.index.setdefault(rank, []).append(positions[indices])

    def _merge(self, rank: int) -> None:
        left, right = self.vocabulary.parts[rank]
        starts = np.concatenate(self.index.pop(rank))
        starts = starts[
            (self.symbols[starts] == left) & (self.symbols[self.after[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.unique(starts))
        right_positions = self.after[starts]
        next_positions = self.after[right_positions]
        self.symbols[starts], self.symbols[right_positions] = rank, _NO_TOKEN
        self.after[starts], self.before[next_positions] = next_positions, starts
        self._post(np.concatenate([self.before[starts], starts]))

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of identical symbols, since the leftmost pair merges first."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self.after[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Pack two token ids into one int64 key, which is negative if either token is missing."""
    return left.astype(np.int64) << 32 | right


def _find_final_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[int, int]:
    """Run BPE on a token's bytes and return the final pair. No other pair can produce the token in any word."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (
        (ranks[parts[0]], ranks[parts[1]])
        if len(parts) == 2
        else (_NO_TOKEN, _NO_TOKEN)
    )
