import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from saltwing.llm import jobs
from saltwing.llm.simhash import (
    anchor_masks,
    drop_near_duplicates,
    fingerprint_components,
    compute_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    documents,
    generate_text,
    table,
)
from tests.support.settings import cluster_like


def reference_fingerprint(text, width=3):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_reference(spark, width):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "a b c d",
                "x " * 9,
                generate_text(random.Random(1), 70_000),
            ]
        )
    )
    actual = compute_fingerprints(documents(spark, rows), width).collect()
    assert {doc_id: value % 2**64 for doc_id, value in actual} == {
        n: reference_fingerprint(text, width) for n, text in rows
    }


@pytest.mark.parametrize("matches", range(3, 9))
def test_every_set_of_matching_bytes_contains_an_anchor_mask(matches):
    for width in range(2, min(matches, 5)):
        masks = [mask % 2**64 for mask in anchor_masks(matches, width)]
        assert {mask.bit_count() for mask in masks} == {8 * width}
        for matching_bytes in combinations(range(8), matches):
            assert any(
                mask & sum(0xFF << 8 * index for index in matching_bytes) == mask
                for mask in masks
            )


@pytest.mark.parametrize(
    ("distance", "large"), [(0, False), (3, False), (3, True), (5, False)]
)
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, distance, large
):
    rng, values = random.Random(3), []
    for _ in range(80):
        values.append(rng.getrandbits(64))
        for _ in range(4):
            byte_indices = rng.sample(
                range(8), rng.randint(max(distance - 1, 0), distance + 1)
            )
            values.append(
                values[-1]
                ^ sum(1 << 8 * index + rng.randrange(8) for index in byte_indices)
            )
    dense_cluster = [values[0] ^ rng.getrandbits(20) for _ in range(200)]
    values = [value - 2**63 for value in [*values, *dense_cluster, *[values[9]] * 300]]
    fingerprints = dict(zip(rng.sample(range(-500, 5000), len(values)), values))
    fingerprints_df = table(
        spark, fingerprints.items(), "doc_id long, fingerprint long"
    )
    with cluster_like(spark, large):
        actual = (
            fingerprint_components(fingerprints_df, distance, tile_rows=64)
            .select("doc_id", "component_id")
            .collect()
        )
    assert sorted(actual) == sorted(
        reference_components(fingerprints, distance).items()
    )


def test_components_preserve_duplicate_rows_and_null_ids(spark):
    rows = [(5, 7), (5, 7), (9, 6), (None, 7), (None, -1), (3, None)]
    actual = fingerprint_components(
        table(spark, rows, "doc_id long, fingerprint long")
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, component_id)
        for row, component_id in zip(rows, [5, 5, 5, None, None, 3])
    )


@pytest.mark.parametrize("large", [False, True])
def test_deduplication_keeps_one_document_per_component_with_all_columns(spark, large):
    text = generate_text(random.Random(4), 3000)
    other_text = generate_text(random.Random(5), 300)
    rows = [
        (4, text),
        (2, text + " end"),
        (9, text),
        (6, other_text),
        (6, other_text),
        (7, None),
        (8, ""),
        (None, text),
    ]
    docs_df = documents(spark, rows)
    with cluster_like(spark, large):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert deduplicated_df.dtypes == docs_df.dtypes
        assert Counter(
            (row.doc_id, row.text, row.node) for row in deduplicated_df.collect()
        ) == Counter((*rows[index], "node") for index in (1, 3, 5, 7))


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_texts_job_matches_brute_force(spark, sample):
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in jobs.read_table(spark, sample, "documents").collect()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_components(fingerprints).items()
    ]
    assert sorted(jobs.near_duplicate_texts(spark, sample).collect()) == sorted(
        expected
    )
