"""Dictionary encoding of texts by word, so that each distinct word is processed only once."""

from __future__ import annotations

from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from saltwing.llm.arrays import concat_selected_lists

# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


class DictionaryEncodedWords(NamedTuple):
    """Encoded texts, where text i concatenates the `distinct` words indexed by `codes[bounds[i]:bounds[i + 1]]`."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def per_text(self, per_word: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        return concat_selected_lists(per_word, self.codes, self.bounds)


def split_words(
    texts: pa.Array, excluded_lead_bytes: bytes = b""
) -> DictionaryEncodedWords:
    """Split texts at their `word_starts`, so that each word keeps its leading space or line feed.

    Also split before a full stop or comma that follows an ASCII letter, as byte-level BPE does.
    """
    offsets, data = texts_to_buffers(texts)
    is_boundary = word_starts(data, excluded_lead_bytes)
    # A text's last byte cannot be a word start, because the following byte belongs to the next text.
    is_boundary[offsets - 1] = False
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_boundary[before_punctuation + 1] = np.isin(
        data[before_punctuation], list(ascii_letters.encode())
    )
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    encoded = texts_from_buffers(word_offsets, data).dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_offsets, offsets),
    )


def word_starts(data: np.ndarray, excluded_lead_bytes: bytes = b"") -> np.ndarray:
    """Return a mask of length `len(data) + 1` marking each space or line feed followed by a visible character.

    The byte-level BPE pre-tokenizer always splits there, regardless of the preceding text, so splitting or joining
    texts at these positions does not change any token. Characters starting with one of `excluded_lead_bytes` are not
    treated as visible.
    """
    is_visible = np.ones(256, bool)
    is_visible[list(_WHITESPACE_LEAD_BYTES + excluded_lead_bytes)] = False
    whitespace_indices = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[whitespace_indices] = is_visible[data[1:][whitespace_indices]]
    return is_start


def texts_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and contiguous data buffer of a string or binary array."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def texts_from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from offsets and a data buffer."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
