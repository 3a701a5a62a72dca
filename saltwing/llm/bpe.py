"""Corpus-scale byte-level BPE. Each distinct word is encoded once, with merges vectorized across words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from saltwing.functions.columns import quote_identifier
from saltwing.llm.arrays import (
    sizes_to_offsets,
    concat_selected_lists,
    batch_ranges,
    split_text_batches,
)
from saltwing.llm.inputs import prepare_texts
from saltwing.llm.merges import Vocabulary, apply_merges
from saltwing.llm.words import split_words, texts_to_buffers
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Pre-tokenization pattern. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Word count and word length limits that cap the broadcast lexicon at 64 MiB, including token IDs.
MAX_LEXICON_WORDS = 1 << 19
_MAX_LEXICON_WORD_BYTES = 24

# Approximate batch sizes within a task: bytes of text for encoding, tokens for decoding.
_ENCODE_BATCH_BYTES = 4 << 20
_DECODE_BATCH_TOKENS = 1 << 20


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    lexicon_words: int = MAX_LEXICON_WORDS,
    round_trip: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and `token_ids` for each row, matching tiktoken's output without special tokens.

    The first pass counts words and encodes the most frequent ones into a broadcast lexicon. The second pass looks
    words up in the lexicon and applies the merges to the remaining words in each batch, so documents are never
    shuffled. `lexicon_words` affects performance but not the output; set it to 0 to skip the first pass.

    If `round_trip` is set, a `data` column holds the `decode` output, avoiding a second Python process per task.

    Null and empty texts produce no tokens. Long texts are not truncated. Duplicate rows and null IDs are preserved.
    """
    texts = prepare_texts(docs, id_col, text_col)
    lexicon = docs.sparkSession.sparkContext.broadcast(
        _build_lexicon(texts, vocabulary, lexicon_words)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, known_ids = lexicon.value
        for batch in split_text_batches(batches, _ENCODE_BATCH_BYTES):
            words = split_words(batch["text"])
            indices = (
                pc.index_in(words.distinct, known_words).fill_null(-1).to_numpy().copy()
            )
            misses = np.flatnonzero(indices < 0)
            indices[misses] = len(known_ids) + np.arange(len(misses))
            all_ids = pa.concat_arrays(
                [known_ids, _encode_words(words.distinct.take(misses), vocabulary)]
            )
            token_ids = words.per_text(all_ids.take(indices))
            decoded = (
                {"data": _decode_all(token_ids, vocabulary.tokens)}
                if round_trip
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}
            )

    return texts.mapInArrow(
        encode_batches,
        "doc_id long, token_ids array<int>" + (", data binary" if round_trip else ""),
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "data",
) -> DataFrame:
    """Decode token IDs to bytes, adding or replacing `output_col` and preserving all rows and other columns.

    The output is binary because a truncated token sequence may not be valid UTF-8. It is null if the list is null
    or contains a null or unknown ID.
    """
    tokens = vocabulary.tokens

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_all(id_lists, tokens)

    return df.withColumn(
        output_col,
        F.arrow_udf(decode_batch, "binary")(
            F.col(quote_identifier(ids_col)).try_cast("array<int>")
        ),
    )


def _build_lexicon(
    texts: DataFrame, vocabulary: Vocabulary, max_words: int
) -> tuple[pa.Array, pa.ListArray]:
    """Return up to `max_words` of the most frequent words in the corpus, along with their token IDs."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.chunked_array(
            [batch["word"].cast(pa.string()) for batch in batches], pa.string()
        ).combine_chunks()
        yield pa.record_batch(
            {"word": words, "token_ids": _encode_words(words, vocabulary)}
        )

    words = (
        _frequent_words(texts, max_words)
        if max_words
        else texts.select(F.col("text").alias("word")).limit(0)
    )
    lexicon = words.mapInArrow(
        encode_batches, "word string, token_ids array<int>"
    ).toArrow()
    known_words = lexicon["word"].cast(pa.large_string())
    known_ids = lexicon["token_ids"].cast(pa.list_(pa.int32()))
    return known_words.combine_chunks(), known_ids.combine_chunks()


def _frequent_words(texts: DataFrame, max_words: int) -> DataFrame:
    """Select up to `max_words` short, repeated words, taking whole frequency buckets in descending order."""
    counts = (
        texts.select("text")
        .mapInArrow(_count_words, "word string, count long")
        .groupBy("word")
    )
    # Eight buckets per power of two gives fewer than 512 buckets in total.
    bucketed = counts.agg(F.floor(8 * F.log2(F.sum("count"))).alias("frequency_class"))
    repeated_words = checkpoint_to_shared_dir(bucketed.where("frequency_class > 0"))
    buckets = sorted(
        repeated_words.groupBy("frequency_class").count().collect(), reverse=True
    )
    cutoff_index = np.searchsorted(
        np.cumsum([size for _, size in buckets]), max_words, "right"
    )
    cutoff_bucket = (
        buckets[cutoff_index].frequency_class if cutoff_index < len(buckets) else 0
    )
    return (
        repeated_words.where(F.col("frequency_class") > cutoff_bucket)
        .select("word")
        .hint("rebalance")
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        words = split_words(batch["text"])
        counts = pa.record_batch(
            {
                "word": words.distinct.cast(batch["text"].type),
                "count": np.bincount(words.codes),
            }
        )
        yield counts.filter(
            pc.less_equal(pc.binary_length(words.distinct), _MAX_LEXICON_WORD_BYTES)
        )


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return the token IDs of each word, encoding each distinct pre-token only once."""
    pretokens = _pretokenize(words.to_pylist())
    dict_array = pa.array(
        chain.from_iterable(pretokens), pa.large_string()
    ).dictionary_encode()
    return concat_selected_lists(
        apply_merges(dict_array.dictionary, vocabulary),
        dict_array.indices,
        sizes_to_offsets(list(map(len, pretokens))),
    )


def _pretokenize(words: list[str]) -> list[list[str]]:
    """Split each word into pre-tokens using `SPLIT_PATTERN`.

    Letter and digit classes depend on the Unicode version. The `tokenizers` regex engine agrees with tiktoken on
    every character. `regex` is faster but recognizes newer characters, so it is only used for ASCII words.
    """
    split_ascii = regex.compile(SPLIT_PATTERN).findall
    split_unicode = pre_tokenizers.Split(
        Regex(SPLIT_PATTERN), "isolated"
    ).pre_tokenize_str
    return [
        (
            split_ascii(word)
            if word.isascii()
            else [piece for piece, _ in split_unicode(word)]
        )
        for word in words
    ]


def _decode_all(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    chunks = [
        _decode_lists(id_lists[start:stop], tokens)
        for start, stop in batch_ranges(offsets, _DECODE_BATCH_TOKENS)
    ]
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def _decode_lists(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    list_offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(tokens))
    byte_offsets, data = texts_to_buffers(tokens.take(np.where(is_unknown, 0, ids)))
    offsets_buffer = pa.py_buffer(byte_offsets[list_offsets].astype(np.int32))
    decoded = pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, offsets_buffer, pa.py_buffer(data)]
    )
    is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
    is_valid[np.searchsorted(list_offsets, np.flatnonzero(is_unknown), "right") - 1] = (
        False
    )
    return pc.if_else(is_valid, decoded, None)
