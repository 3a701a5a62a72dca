import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from saltwing.llm import jobs
from tests.llm.corpus import documents, generate_text, table


def write_corpus(spark, dataset_dir, rows, toxic_ids):
    docs = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(str(dataset_dir / "documents.parquet"))
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id, _ in rows[:150]]
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(dataset_dir / "labels.parquet")
    )
    return str(dataset_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Return a dataset path and the expected output texts. The toxic phrase and the password are synthetic."""
    rng = random.Random(1)
    clean = {doc_id: generate_text(rng, rng.randint(40, 400)) for doc_id in range(200)}
    toxic = {
        doc_id: clean.pop(doc_id) + " grobnik snarfle" * 4
        for doc_id in range(0, 200, 5)
    }
    clean |= {300: None, 301: generate_text(rng, 30_000)}
    duplicates = [(400, clean[1]), (401, clean[301] + " end"), (402, ""), (2, clean[2])]
    rows = [
        *sorted((clean | toxic).items()),
        *duplicates,
        (500, "log in with password=MadeUpForTheTest now"),
    ]
    dataset_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, toxic)
    return dataset_dir, clean | {300: "", 500: "log in with [REDACTED] now"}


def test_packed_tokens_decode_to_filtered_deduplicated_redacted_texts(spark, corpus):
    dataset_dir, expected = corpus
    ids_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, dataset_dir).collect()):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.tokens, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(jobs.resolve_tokenizer_path("byte_bpe_50k.json"))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()
    } == expected


def test_all_stages_except_last_preserve_schema(spark, corpus):
    docs = jobs.read_table(spark, corpus[0], "documents")
    assert all(
        stage(spark, docs, corpus[0]).dtypes == docs.dtypes
        for _, stage in corpus_pipeline.STAGES[:-1]
    )


def test_empty_dataset_returns_no_pieces(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], {})).isEmpty()
