import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from saltwing.llm import jobs
from saltwing.llm.packing import ContextTiers, assemble_sequences, pack_documents
from saltwing.llm.tokenizing import BlockTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_bpe import generate_random_texts

SMALL_TIERS = ContextTiers((16, 32, 64, 128), devices=4, device_tokens=256)


@pytest.fixture(scope="module")
def path():
    return jobs.resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    lengths = [20_000, *(round(rng.lognormvariate(2, 1)) for _ in range(3000))]
    return dict(
        enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(rng, length) for length in lengths)]
        )
    )


@pytest.fixture(scope="module")
def pieces(spark, path, texts):
    return pack_documents(
        documents(spark, texts.items()), path, 7, SMALL_TIERS, pool_bytes=400_000
    ).collect()


def group_pieces(pieces, group_key, sort_key):
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def encode_with_reference_tokenizer(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_block_tokenizer_matches_reference_tokenizer(name):
    texts = [*EDGE_CASE_TEXTS[1:], " ", "a", "\n", "b", *generate_random_texts(5000)]
    path = jobs.resolve_tokenizer_path(name)
    assert BlockTokenizer(path).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(path, texts)
    assert BlockTokenizer(path).encode(pa.array([""])).to_pylist() == [[]]


def test_document_pieces_concatenate_to_token_ids_plus_eos(pieces, path, texts):
    by_document = group_pieces(pieces, "doc_id", "start")
    for doc_id, ids in zip(
        texts, encode_with_reference_tokenizer(path, texts.values())
    ):
        doc_pieces = by_document[doc_id]
        assert np.frombuffer(
            b"".join(piece.tokens for piece in doc_pieces), "<u4"
        ).tolist() == [*ids, 7]
        assert [*(piece.start for piece in doc_pieces), doc_pieces[0].doc_tokens] == [
            0,
            *accumulate(piece.length for piece in doc_pieces),
        ]


def test_sequences_are_full_except_last_in_each_pool(pieces):
    num_partial = 0
    for seq_pieces in group_pieces(pieces, "sequence_id", "offset").values():
        *offsets, length = 0, *accumulate(piece.length for piece in seq_pieces)
        assert [
            piece.offset for piece in seq_pieces
        ] == offsets and length <= seq_pieces[0].window
        assert (
            len({(piece.window, piece.step_id, piece.device) for piece in seq_pieces})
            == 1
        )
        num_partial += length < seq_pieces[0].window
    assert num_partial <= len({piece.sequence_id >> 32 for piece in pieces}) == 3


def test_uses_all_tiers_and_fills_long_windows_with_mostly_unsplit_short_documents(
    pieces,
):
    assert {piece.window for piece in pieces} == set(SMALL_TIERS.windows)
    assert any(piece.window == 128 and piece.doc_tokens <= 16 for piece in pieces)
    assert (
        np.mean(
            [
                piece.length == piece.doc_tokens
                for piece in pieces
                if piece.start == 0 and piece.doc_tokens <= 128
            ]
        )
        > 0.9
    )


def test_steps_use_one_tier_and_balance_load_across_devices(pieces):
    imbalances, num_incomplete = [], 0
    for step_pieces in group_pieces(pieces, "step_id", "device").values():
        assert len({piece.window for piece in step_pieces}) == 1
        devices = group_pieces(step_pieces, "device", "offset").values()
        if [sum(piece.length for piece in device) for device in devices] != [256] * 4:
            num_incomplete += 1
            continue
        costs = [sum(piece.length**2 for piece in device) for device in devices]
        imbalances.append(max(costs) / np.mean(costs))
    assert num_incomplete <= 3 and np.mean(imbalances) < 1.02


def test_packing_is_independent_of_input_order_and_partitioning(
    spark, many_partitions, path, texts, pieces
):
    docs = documents(spark, reversed(texts.items())).repartition(5)
    assert sorted(
        pack_documents(docs, path, 7, SMALL_TIERS, pool_bytes=400_000).collect()
    ) == sorted(pieces)


def test_packs_all_duplicate_rows_when_pool_overflows(spark, path):
    rows = [*[(1, "one two three")] * 500, *[(None, None)] * 3]
    packed = pack_documents(
        documents(spark, rows), path, 7, SMALL_TIERS, pool_bytes=10_000
    ).collect()
    assert sum(
        (Counter({piece.doc_id: piece.length}) for piece in packed), Counter()
    ) == {1: 2000, None: 3}
    assert len({(piece.sequence_id, piece.offset) for piece in packed}) == len(packed)


def test_heavily_duplicated_rows_are_spread_across_all_pools(spark, path):
    rows = [
        *enumerate(["one two three"] * 2000),
        *[(1, "one two three")] * 2000,
        *[(None, "one two three")] * 2000,
    ]
    packed, packed_reversed = (
        pack_documents(
            documents(spark, ordered_rows), path, 7, SMALL_TIERS, pool_bytes=170_000
        ).collect()
        for ordered_rows in (rows, rows[::-1])
    )
    pool_sizes = Counter(piece.sequence_id >> 32 for piece in packed)
    assert len(pool_sizes) == 10 and max(pool_sizes.values()) < 700
    assert Counter(piece.doc_id for piece in packed) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert sorted(packed, key=str) == sorted(packed_reversed, key=str)


def test_sequences_are_assembled_and_padded_to_window_size(spark, path):
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, [(1, "a"), (2, "")]), path, 7, SMALL_TIERS), 9
    ).collect()
    assert (np.frombuffer(sequence.tokens, "<u4").tolist(), sequence.piece_lengths) == (
        [64, 7, 7, *[9] * 13],
        [2, 1],
    )


def test_empty_input_returns_no_pieces(spark, path):
    assert pack_documents(documents(spark, []), path, 7).isEmpty()


@pytest.mark.parametrize("windows", [(), (0, 8), (16, 8), (8, 8), (1000,)])
def test_rejects_invalid_context_tiers(windows):
    with pytest.raises(ValueError):
        ContextTiers(windows)


def test_packing_layout_has_correct_checksums_and_bounded_padding(spark, sample, path):
    doc_ids, texts = zip(
        *jobs.read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    ids_by_doc = {
        doc_id: np.array([*ids, 0], "<u4")
        for doc_id, ids in zip(doc_ids, encode_with_reference_tokenizer(path, texts))
    }
    layout = jobs.packing_layout(spark, sample).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        )
        for piece in layout
    )
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in layout) == total_tokens
    assert (
        sum({piece.sequence_id: piece.window for piece in layout}.values())
        < total_tokens + 1024
    )
