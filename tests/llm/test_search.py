import math
import random

import duckdb
import numpy as np
import pytest

from saltwing.llm import jobs
from saltwing.llm.search import quantise_vectors, top_k
from tests.llm.corpus import embeddings, table

SPARSE_SCHEMA = "vec_id long, terms array<int>, weights array<long>"


def brute_force_top_k(queries, candidates, k, skip_own=True):
    hits = []
    for query_id, query in queries.items():
        scores = [
            (
                -sum(weight * terms.get(term, 0) for term, weight in query.items()),
                vec_id,
            )
            for vec_id, terms in candidates.items()
            if vec_id != query_id or not skip_own
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


def make_sparse_df(spark, rows):
    return table(
        spark,
        [(vec_id, list(terms), list(terms.values())) for vec_id, terms in rows.items()],
        SPARSE_SCHEMA,
    )


@pytest.mark.parametrize("k", [1, 7, 500])
def test_dense_vectors_with_ties_and_edge_cases_match_brute_force(spark, k):
    vectors = np.random.default_rng(1).integers(-3, 4, (150, 5)) / 128
    valid_rows = [
        *enumerate(vectors.tolist(), -20),
        (200, [0.0] * 5),
        (205, []),
        (210, [0.5]),
        (215, [2.0**20] * 9),
    ]
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [1e30],
    ]
    rows = [*valid_rows, valid_rows[3], *enumerate(invalid_vectors, 300), (None, [1.0])]
    sparse_df = quantise_vectors(embeddings(spark, rows))
    actual = top_k(
        sparse_df.where("vec_id % 5 = 0"), sparse_df, k, tile_postings=100
    ).collect()
    terms = {
        vec_id: {term: math.floor(64 * x) for term, x in enumerate(vector)}
        for vec_id, vector in valid_rows
    }
    assert sorted(actual) == brute_force_top_k(
        {key: row for key, row in terms.items() if key % 5 == 0}, terms, k
    )


def test_sparse_vectors_across_multiple_score_arrays_match_brute_force(spark):
    rng = random.Random(2)

    def generate_vectors(count):
        terms = iter(lambda: int(rng.paretovariate(0.4)) % 9999, None)
        return {
            n: {next(terms): rng.randint(-2, 2) for _ in range(4)} for n in range(count)
        }

    queries = generate_vectors(150)
    candidates = generate_vectors(9000)
    result_df = top_k(
        make_sparse_df(spark, queries),
        make_sparse_df(spark, candidates),
        12,
        skip_own=False,
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        queries, candidates, 12, skip_own=False
    )


@pytest.mark.parametrize("weight", [11, 12, 181, 182, 46_340, 46_341, 2**31 - 1])
def test_scores_do_not_overflow_at_integer_type_boundaries(spark, weight):
    rows = {1: {0: weight}, 2: {0: weight}, 3: {0: -weight}}
    sparse_df = make_sparse_df(spark, rows)
    assert sorted(top_k(sparse_df, sparse_df, 2).collect()) == brute_force_top_k(
        rows, rows, 2
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = quantise_vectors(embeddings(spark, [(1, [1.0])]))
    empty_df = quantise_vectors(embeddings(spark, []))
    assert [
        top_k(*inputs, 3).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_nearest_vectors_job_matches_reference_sql(spark, sample):
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW embeddings AS FROM '{sample}/embeddings.parquet'")
    result_df = jobs.nearest_vectors(spark, sample)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert sorted(result_df.collect()) == sorted(
        connection.execute(jobs.NEAREST_VECTORS_SQL).fetchall()
    )
