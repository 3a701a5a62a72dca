import random
from collections import Counter

import numpy as np
import pytest

from saltwing.llm import jobs
from saltwing.llm.linear import SparseMatrix, fit_logistic, sigmoid
from saltwing.llm.toxicity import THRESHOLD, drop_toxic, score_toxicity, train_chain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    generate_text,
    table,
    with_conflicting_columns,
)

# Made-up words are used as placeholders for abusive language.
INSULTS = ["grobnik", "snarfle", "dumbozo"]
THREATS = ["zapyou", "crushim"]
CATEGORIES = ["insult", "threat", "toxic"]
LABEL_SCHEMA = "doc_id long, insult int, threat boolean, toxic int"


def examples(seed, count):
    rng, rows = random.Random(seed), []
    for doc_id in range(count):
        words = generate_text(rng, rng.randint(20, 300)).split()
        is_insult = rng.random() < 0.15
        is_threat = rng.random() < 0.1
        words += rng.choices(INSULTS, k=is_insult * (2 + len(words) // 50))
        words += rng.choices(THREATS, k=is_threat * (2 + len(words) // 50))
        rng.shuffle(words)
        rows.append(
            (
                doc_id,
                " ".join(words),
                int(is_insult),
                is_threat,
                int(is_insult or is_threat),
            )
        )
    return rows


def train_model(spark, rows, categories=CATEGORIES, **train_kwargs):
    labels_df = with_conflicting_columns(
        table(spark, [(row[0], *row[2:]) for row in rows], LABEL_SCHEMA)
    )
    return train_chain(
        documents(spark, [row[:2] for row in rows]),
        labels_df,
        categories,
        **train_kwargs,
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = examples(1, 500)
    edge_cases = [
        (900, None, 0, False, 0),
        (901, "", None, None, None),
        (902, "grobnik", 1, None, 1),
        (None, "x", 1, True, 1),
    ]
    return train_model(spark, [*rows, *rows[:9], *edge_cases])


def test_predicts_every_category_on_held_out_documents(spark, model):
    rows = examples(2, 400)
    scores = dict(
        score_toxicity(documents(spark, [row[:2] for row in rows]), model).collect()
    )
    for label_index, category in enumerate(CATEGORIES, 2):
        assert (
            np.mean(
                [
                    (scores[row[0]][category] >= THRESHOLD) == row[label_index]
                    for row in rows
                ]
            )
            >= 0.99
        )
    assert all(min(link.precision, link.recall) > 0.95 for link in model.links)


def test_chained_classifiers_use_upstream_probabilities(model):
    assert [len(link.earlier_weights) for link in model.links] == [0, 1, 2]
    assert all(model.links[-1].earlier_weights > 0)


def test_overfitted_upstream_classifier_gets_low_weight(spark):
    rng = random.Random(3)
    random_labels = [rng.randint(0, 1) for _ in range(400)]
    rows = [
        (doc_id, generate_text(rng, 200), label, False, label)
        for doc_id, label in enumerate(random_labels)
    ]
    noise_model = train_model(spark, rows, ["insult", "toxic"])
    assert (
        noise_model.links[0].precision < 0.6
        and noise_model.links[1].earlier_weights[0] < 0.5
    )


def test_filter_scores_full_text_and_keeps_clean_edge_cases(spark, model):
    clean_text = generate_text(random.Random(4), 30_000)
    clean_rows = [*enumerate([*EDGE_CASE_TEXTS, clean_text]), (None, "one"), (3, "one")]
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (50, clean_text + " GROBNIK, snarfles!" * 400),
            (51, "zapyou crushim"),
        ],
    )
    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.dtypes == docs_df.dtypes
        and get_executed_plan(filtered_df).count("predict(") == 1
    )
    assert Counter(
        (row.doc_id, row.text, row.probabilities) for row in filtered_df.collect()
    ) == Counter((*row, "probabilities") for row in clean_rows)
    assert drop_toxic(docs_df, model, ["insult"]).count() == len(clean_rows) + 1


def test_model_without_toxic_examples_or_features_drops_nothing(spark):
    rows = examples(5, 60)
    docs_df = documents(spark, [row[:2] for row in rows])
    clean_rows = [row for row in rows if not row[4]]
    for trivial_model in (
        train_model(spark, []),
        train_model(spark, clean_rows),
        train_model(spark, rows, max_features=0),
    ):
        assert drop_toxic(docs_df, trivial_model).count() == len(rows)
    assert score_toxicity(documents(spark, []), trivial_model).collect() == []


def test_training_sample_is_capped_and_independent_of_row_order(spark):
    rows = examples(6, 300)
    forward_model = train_model(spark, rows, max_docs=120)
    reversed_model = train_model(spark, rows[::-1], max_docs=120)
    assert (
        forward_model.links[-1].intercept
        == reversed_model.links[-1].intercept
        != train_model(spark, rows).links[-1].intercept
    )


def test_logistic_regression_converges_to_near_zero_gradient():
    rng = np.random.default_rng(7)
    features = rng.standard_normal((300, 6)) * (rng.random((300, 6)) < 0.6)
    labels = (rng.random(300) < sigmoid(features @ np.arange(-2, 4))).astype(float)
    indices = np.nonzero(features[:, :4])
    *weights, intercept = fit_logistic(
        SparseMatrix(300, *indices, features[indices]), 4, features[:, 4:], labels, 2.0
    )
    residuals = sigmoid(features @ np.concatenate(weights) + intercept) - labels
    assert (
        np.abs(
            [*(residuals @ features + 2.0 * np.concatenate(weights)), residuals.sum()]
        ).max()
        < 0.05
    )


def test_high_recall_and_specificity_on_held_out_sample(spark, large_sample):
    docs_df, labels_df = (
        jobs.read_table(spark, large_sample, name) for name in ("documents", "labels")
    )
    chain = train_chain(
        docs_df, labels_df.where("doc_id % 4 > 0"), ["quality", "toxic"]
    )
    held_out_df = labels_df.where("doc_id % 4 = 0")
    scored_rows = (
        score_toxicity(docs_df.join(held_out_df, "doc_id"), chain)
        .join(held_out_df, "doc_id")
        .collect()
    )
    confusion = Counter(
        (row.toxic, row.probabilities["toxic"] >= THRESHOLD) for row in scored_rows
    )
    assert (
        confusion[1, True] > 9 * confusion[1, False]
        and confusion[0, False] > 99 * confusion[0, True]
    )


def test_toxicity_scores_job_classifies_all_documents(spark, sample):
    kept_by_id = {
        row.doc_id: row.kept for row in jobs.toxicity_scores(spark, sample).collect()
    }
    labels = jobs.read_table(spark, sample, "labels").collect()
    assert len(kept_by_id) == jobs.read_table(spark, sample, "documents").count()
    assert np.mean([kept_by_id[row.doc_id] != row.toxic for row in labels]) > 0.97
