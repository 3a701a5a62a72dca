import random
import re

import pytest

from saltwing.llm import jobs
from saltwing.llm.license_templates import (
    LICENSES,
    LICENSE_EXCERPTS,
    ALL_RIGHTS_RESERVED,
    standard_templates,
    template_texts,
)
from saltwing.llm.licenses import (
    ROWS_PER_BAND,
    required_band_count,
    find_licenses,
    jaccard_lower_bound,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.settings import cluster_like


def make_shingles(words):
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def make_templates_df(spark, rows):
    return with_conflicting_columns(table(spark, rows, "license string, text string"))


def test_each_standard_template_matches_only_its_own_license(spark):
    rng = random.Random(1)
    templates = template_texts()
    rows = [
        (n, f"{generate_text(rng, n)}\n{text.upper()}\n{generate_text(rng, 30)}")
        for n, (_, text) in enumerate(templates)
    ]
    matches = find_licenses(documents(spark, rows), standard_templates(spark)).collect()
    assert sorted(matches) == [
        (n, name, 1.0, n, n + len(re.findall("[A-Za-z0-9]+", text)) - 1)
        for n, (name, text) in enumerate(templates)
    ]
    assert {name for name, _ in templates} == set(LICENSES)


@pytest.mark.parametrize("large", [False, True])
def test_edited_copies_at_any_offset_match_brute_force(spark, large):
    rng = random.Random(2)
    templates = {
        f"L{size}": [f"w{size}x{n}" for n in range(size)]
        for size in (5, 9, 35, 36, 67, 68, 150)
    }
    rows, expected = [], []
    for doc_id in range(350):
        name, words = rng.choice(list(templates.items()))
        edited = [word if rng.random() > 0.035 else "changed" for word in words]
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, doc_id)} {' '.join(edited)} {generate_text(rng, doc_id % 7)}",
            )
        )
        containment = len(make_shingles(edited) & make_shingles(words)) / len(
            make_shingles(words)
        )
        expected += [(doc_id, name, containment)] * (containment >= 0.8)
    with cluster_like(spark, large):
        matches = find_licenses(
            documents(spark, rows),
            make_templates_df(spark, zip(templates, map(" ".join, templates.values()))),
        )
        assert sorted(row[:3] for row in matches.collect()) == expected
    assert 150 < len(expected) < 300


def test_handles_edge_cases_multiple_licenses_and_fragmented_text(spark):
    rng = random.Random(3)
    words = LICENSE_EXCERPTS["MIT"].split()
    fragmented_mit = f" {generate_text(rng, 400)} ".join(
        " ".join(words[start : start + 14]) for start in range(0, len(words), 10)
    )
    edited_bsd = LICENSE_EXCERPTS["BSD-3-Clause"].replace(
        "the copyright holder", "Acme"
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, fragmented_mit, "MIT License, all rights"]),
        (
            20,
            "Released under the MIT License. Licensed under CC BY-NC 4.0. All rights reserved",
        ),
        *[(21, f"{generate_text(rng, 100_000)}\n * {edited_bsd}")] * 2,
        (22, "all rights reserved " * 2000),
        (None, "All  rights\nreserved"),
    ]
    matches = find_licenses(documents(spark, rows), standard_templates(spark)).collect()
    expected = {
        (20, "MIT"),
        (20, "CC-BY-NC-4.0"),
        (21, "BSD-3-Clause"),
        *((n, ALL_RIGHTS_RESERVED) for n in (20, 22, None)),
    }
    assert len(matches) == len(expected) and {row[:2] for row in matches} == expected


def test_empty_input_or_invalid_templates_return_no_matches(spark):
    assert find_licenses(documents(spark, []), standard_templates(spark)).isEmpty()
    invalid_templates = make_templates_df(
        spark, [("a", None), ("b", " - "), (None, "one")]
    )
    assert find_licenses(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), invalid_templates
    ).isEmpty()


@pytest.mark.parametrize("containment", [0.5, 0.8, 1.0])
def test_lsh_band_count_bounds_false_negative_rate_at_min_jaccard(containment):
    template = set(range(100))
    window = set(range(100 - round(100 * containment), 400 - round(100 * containment)))
    jaccard = len(template & window) / len(template | window)
    assert jaccard == pytest.approx(jaccard_lower_bound(containment))
    assert (1 - jaccard**ROWS_PER_BAND) ** required_band_count(
        containment, 1e-4
    ) <= 1e-4


def test_license_report_matches_substring_search(spark, sample):
    def normalize(text):
        return " " + " ".join(re.findall(r"[^\W_]+", text.lower())) + " "

    notices = [(name, normalize(text)) for name, text in template_texts()]
    texts = {
        row.doc_id: normalize(row.text)
        for row in jobs.read_table(spark, sample, "documents").collect()
    }
    expected = {
        n: ",".join(sorted({name for name, notice in notices if notice in text}))
        for n, text in texts.items()
    }
    report = jobs.license_report(spark, sample).collect()
    assert {row.doc_id: row.licenses for row in report} == expected
    assert {row.terms for row in report} == {
        None,
        "permissive",
        "copyleft",
        "restricted",
    }
