"""Token ids from a tokenizer of the `tokenizers` library, for blocks of text."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from saltwing.llm.arrays import sizes_to_offsets, build_list_array
from saltwing.llm.words import (
    split_words,
    texts_to_buffers,
    texts_from_buffers,
    word_starts,
)

# Distinct words go to the tokenizer joined into texts of this many, which spreads the cost of a call.
_WORDS_PER_CALL = 256


class BlockTokenizer:
    """Gives the ids that the tokenizer gives for each whole text, without special tokens added, padding or truncation.

    A plain byte-level tokenizer treats each word on its own, so it is shown only the distinct words of a block,
    which is several times faster. Any other is shown the texts.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added = self._tokenizer.get_added_tokens_decoder()
        self._added_leads = bytes(token.content.encode()[0] for token in added.values())
        self._token_bytes = None
        if _supports_per_word_encoding(self._tokenizer):
            # A byte-level token is written with one character per byte.
            sizes = {
                number: len(token)
                for token, number in self._tokenizer.get_vocab().items()
            }
            sizes |= {
                number: len(token.content.encode()) for number, token in added.items()
            }
            self._token_bytes = np.array(
                [sizes.get(number, 0) for number in range(max(sizes) + 1)], np.int32
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._token_bytes is None:
            per_text = list(self._ids(texts))
            return build_list_array(
                sizes_to_offsets(list(map(len, per_text))),
                np.concatenate([np.empty(0, np.int32), *per_text]),
            )
        words = split_words(texts, self._added_leads)
        bounds, data = texts_to_buffers(words.distinct)
        # A word that opened its text has no blank before it, and would run together with the word before it here.
        stands_apart = word_starts(data, self._added_leads)[bounds] & (
            np.diff(bounds, append=len(data)) > 1
        )
        calls = bounds[~stands_apart | (np.arange(len(bounds)) % _WORDS_PER_CALL == 0)]
        ids = np.concatenate(
            [np.empty(0, np.int32), *self._ids(texts_from_buffers(calls, data))]
        )
        return words.per_text(
            build_list_array(
                np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds), ids
            )
        )

    def _ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        # A task has one core, and the library's own threads would only compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for text in texts:
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text.as_py()], add_special_tokens=False
            )
            yield np.array(encoding.ids, np.int32)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    splitter = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and all(
            tokenizer.token_to_id(letter) is not None for letter in splitter.alphabet()
        )
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or re.search(r"[\s.,]", token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
