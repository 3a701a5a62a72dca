import hashlib
import random
import sys
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from saltwing.llm import jobs
from saltwing.llm.bpe import SPLIT_PATTERN, decode, encode
from saltwing.llm.merges import Vocabulary, apply_merges
from saltwing.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    table,
)

BYTES = [bytes([value]) for value in range(256)]


def make_tiktoken_encoder(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def generate_random_texts(count):
    rng = random.Random(1)
    whitespace = [
        *" " * 6,
        *"\n\n\n\t\r\x0b\x1c\x85\xa0",
        "\N{EM SPACE}",
        "\N{OGHAM SPACE MARK}",
    ]
    fragments = [*whitespace, *"'.,-0é語—s", "ll", "aa", "The"]
    return ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(jobs.resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_encode_matches_tiktoken_and_round_trips(spark, vocabulary, lexicon_words):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *generate_random_texts(3000),
                generate_text(random.Random(2), 100_000),
            ]
        ),
        (None, "x y"),
        (None, "x y"),
    ]
    actual = decode(
        encode(documents(spark, rows), vocabulary, lexicon_words), vocabulary
    ).collect()
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert Counter(
        (doc_id, bytes(data), *ids) for doc_id, ids, data in actual
    ) == Counter(
        (doc_id, (text or "").encode(), *tiktoken_encode(text or ""))
        for doc_id, text in rows
    )


def test_encode_supports_multilingual_vocabulary(spark):
    multilingual_vocab = Vocabulary.read(
        jobs.resolve_tokenizer_path("byte_bpe_multi_50k.tiktoken")
    )
    mixed_text = b"".join(
        random.Random(3).choices(multilingual_vocab.tokens.to_pylist(), k=9000)
    ).decode(errors="ignore")
    texts = [*EDGE_CASE_TEXTS[1:], mixed_text]
    actual = encode(documents(spark, enumerate(texts)), multilingual_vocab).collect()
    assert sorted(actual) == list(
        enumerate(map(make_tiktoken_encoder(multilingual_vocab), texts))
    )


def test_unicode_character_classes_match_tiktoken(spark):
    # Each merge applies only if the next character is in the same class as the prefix (letter, digit or punctuation).
    probe_vocab = Vocabulary.of(
        [
            *BYTES,
            *(
                prefix + lead_byte
                for prefix in (b"a", b"1", b"!")
                for lead_byte in BYTES[0xC2:]
            ),
        ]
    )
    characters = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        "".join(f" a{char} 1{char} !{char}" for char in characters[offset::64])
        for offset in range(64)
    ]
    actual = (
        encode(documents(spark, enumerate(texts)), probe_vocab, lexicon_words=0)
        .toArrow()
        .sort_by("doc_id")
    )
    expected = pa.array(
        map(make_tiktoken_encoder(probe_vocab), texts), actual["token_ids"].type
    )
    assert actual["token_ids"].combine_chunks().equals(expected)


def test_overlapping_pairs_and_unreachable_tokens_match_tiktoken():
    small_vocab = Vocabulary.of(
        [*BYTES, b"aa", b"ab", b"aaaa", b"aab", b"abab", b"bb", b"aaa", b"cbc"]
    )
    rng = random.Random(4)
    words = [
        "cbc",
        "acbc",
        *("".join(rng.choices("aaabbc", k=rng.randint(1, 25))) for _ in range(2000)),
    ]
    assert apply_merges(pa.array(words), small_vocab).to_pylist() == list(
        map(make_tiktoken_encoder(small_vocab), words)
    )


@pytest.mark.parametrize("tokens", [BYTES[1:], [*BYTES, b"abc", b"ab"]])
def test_vocabulary_rejects_invalid_merge_ranks(tokens):
    with pytest.raises(ValueError):
        Vocabulary.of(tokens)


def test_split_words_is_lossless():
    texts = generate_random_texts(200)
    words = split_words(pa.array(["skipped", *texts])[1:])
    characters = words.per_text(
        pa.array([list(word) for word in words.distinct.to_pylist()])
    )
    assert ["".join(text) for text in characters.to_pylist()] == texts


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    id_lists = [[], None, [64, None], [64], [-1], [], [64, 50_256], [127]]
    df = table(
        spark,
        [(n, ids, "old") for n, ids in enumerate(id_lists)],
        "n int, token_ids array<int>, data string",
        1,
    )
    actual = sorted(decode(df, vocabulary).collect())
    assert [row.data for row in actual] == [
        b"",
        None,
        None,
        b"a",
        None,
        b"",
        None,
        b"\xc3",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []


def test_round_trip_job_digests_match_tiktoken_without_shuffle(
    spark, sample, vocabulary
):
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    expected = []
    for row in jobs.read_table(spark, sample, "documents").collect():
        ids = tiktoken_encode(row.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), row.text)
        )
        expected.append((row.doc_id, len(ids), *digests))
    actual = jobs.token_round_trip(spark, sample)
    assert sorted(actual.collect()) == sorted(
        expected
    ) and "Exchange" not in get_executed_plan(actual)
