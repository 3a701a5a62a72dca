"""Toxicity scoring with chained linear models (Read et al., "Classifier Chains for Multi-label Classification", 2009).

Each category's classifier uses the text features and the predicted probabilities of the preceding categories. Training
uses out-of-fold probabilities, so that later classifiers learn how reliable they are on unseen documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import quote_identifier, with_columns_computed_once
from saltwing.llm.arrays import (
    sizes_to_offsets,
    flatten_lists,
    build_list_array,
    sizes_to_segment_ids,
    run_bounds,
    split_text_batches,
)
from saltwing.llm.inputs import normalize_id, normalize_text, prepare_texts
from saltwing.llm.linear import SparseMatrix, fit_logistic, sigmoid
from saltwing.llm.words import split_words
from saltwing.sources.workspace import checkpoint_to_shared_dir

# The chain is fitted in a single process, so the sample is capped by document count and total feature values.
MAX_TRAINING_DOCS = 12_000
MAX_TRAINING_FEATURES = 6_000_000

NUM_FOLDS = 4

# Assumes that keeping a toxic document costs three times as much as dropping a clean one.
THRESHOLD = 0.25

# A term is a single character of a script without spaces, a run of letters and digits, or a run of symbols.
_TERM_PATTERN = re.compile(r"[\u3040-\u9fff]|[^\W_\u3040-\u9fff]+|[^\w\s]{2,}")

# Each term's prefix is also a feature, which generalises to word endings not seen in training.
_STEM_LENGTH = 5

# A feature is selected if its association with the category is significant at the 1% level by the G-test.
_MIN_CHI_SQUARED = 6.63
_L2_PENALTY = 0.5


class CategoryClassifier(NamedTuple):
    """Binary classifier for one category, with its out-of-fold precision and recall at `THRESHOLD`."""

    category: str
    feature_weights: np.ndarray
    earlier_weights: np.ndarray
    intercept: float
    precision: float = np.nan
    recall: float = np.nan

    def predict(self, features: SparseMatrix, earlier_probs: np.ndarray) -> np.ndarray:
        return sigmoid(
            features.times(self.feature_weights)
            + earlier_probs @ self.earlier_weights
            + self.intercept
        )


class ClassifierChain(NamedTuple):
    """An ordered chain of category classifiers that share a `vocabulary` of text feature hashes."""

    vocabulary: np.ndarray
    links: list[CategoryClassifier]

    @property
    def categories(self) -> list[str]:
        return [classifier.category for classifier in self.links]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per category."""
        features = _text_features(texts, self.vocabulary)
        features = features._replace(
            columns=np.searchsorted(self.vocabulary, features.columns)
        )
        probabilities = np.empty((len(texts), len(self.links)))
        for i, classifier in enumerate(self.links):
            probabilities[:, i] = classifier.predict(features, probabilities[:, :i])
        return probabilities


def train_chain(
    docs_df: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_docs: int = MAX_TRAINING_DOCS,
    max_features: int = MAX_TRAINING_FEATURES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain in the order of `categories`, which are 0/1 or boolean columns of `labels`.

    Documents are sampled by a hash of their id, up to `max_docs` whole documents and `max_features` feature values.
    A null label excludes a document from that category only. Duplicate labels resolve to their maximum, and labels
    with no matching document are ignored. A category with only one class always predicts that class, and a category
    with no labels always predicts negative.
    """
    if not categories:
        raise ValueError("a chain needs at least one category")
    sample = _training_sample(
        prepare_texts(docs_df, id_col, text_col),
        _prepare_labels(labels, categories, id_col),
        max_docs,
    )
    sample = (
        _limit_to_feature_budget(sample, max_features)
        .orderBy("draw", "content")
        .toArrow()
    )
    targets = flatten_lists(sample["labels"])[1].reshape(-1, len(categories))
    # Assign folds by content hash so that duplicate texts cannot leak between training and held-out data.
    folds = sample["content"].to_numpy() % NUM_FOLDS
    vocabulary, features = _recurring_features(sample)
    del sample
    pa.default_memory_pool().release_unused()

    classifiers = []
    out_of_fold_probs = np.empty(targets.shape)
    for i, category in enumerate(categories):
        earlier_probs = out_of_fold_probs[:, :i]
        y_true = targets[:, i]
        for held_out in (folds == fold for fold in range(NUM_FOLDS)):
            fold_classifier = _fit_category_classifier(
                category,
                features,
                len(vocabulary),
                earlier_probs,
                np.where(held_out, np.nan, y_true),
            )
            out_of_fold_probs[held_out, i] = fold_classifier.predict(
                features, earlier_probs
            )[held_out]
        predicted_positive = (out_of_fold_probs[:, i] >= THRESHOLD) & ~np.isnan(y_true)
        true_positives = y_true[predicted_positive].sum()
        classifier = _fit_category_classifier(
            category, features, len(vocabulary), earlier_probs, y_true
        )
        classifiers.append(
            classifier._replace(
                precision=true_positives / max(predicted_positive.sum(), 1),
                recall=true_positives / max(np.nansum(y_true), 1),
            )
        )
    is_used = np.any([classifier.feature_weights for classifier in classifiers], axis=0)
    return ClassifierChain(
        vocabulary[is_used],
        [
            classifier._replace(feature_weights=classifier.feature_weights[is_used])
            for classifier in classifiers
        ],
    )


def score_toxicity(
    docs_df: DataFrame,
    model: ClassifierChain,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's `doc_id` and `probabilities`, a map from category to probability.

    Each full text is scored independently and without a shuffle, so duplicate rows and null ids need no special
    handling. A null or empty text scores the same as a text with no in-vocabulary terms.
    """
    return _with_probabilities(
        docs_df.select(
            normalize_id(id_col).alias("doc_id"), normalize_text(text_col).alias("text")
        ),
        model,
    ).drop("text")


def drop_toxic(
    docs_df: DataFrame,
    model: ClassifierChain,
    categories: Sequence[str] = (),
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows that score below `threshold` in each of `categories` (all by default), preserving all columns."""
    if unknown := set(categories) - set(model.categories):
        raise ValueError(f"the chain does not predict {sorted(unknown)}")
    scored_df = _with_probabilities(
        docs_df.select(
            F.struct("*").alias("doc"), normalize_text(text_col).alias("text")
        ),
        model,
    )
    max_probability = F.array_max(
        F.array(
            *(F.col("probabilities")[name] for name in categories or model.categories)
        )
    )
    return scored_df.where(max_probability < threshold).select("doc.*")


def _with_probabilities(df: DataFrame, model: ClassifierChain) -> DataFrame:
    def predict(texts: pa.Array) -> pa.Array:
        batch_probs = (
            model.predict(batch["text"]).ravel()
            for batch in split_text_batches([pa.record_batch({"text": texts})])
        )
        return build_list_array(
            np.arange(len(texts) + 1) * len(model.links),
            np.concatenate([[], *batch_probs]),
        )

    predictions = F.arrow_udf(predict, "array<double>")("text")
    return with_columns_computed_once(
        df, probabilities=F.map_from_arrays(F.lit(model.categories), predictions)
    )


def _text_features(
    texts: pa.Array, vocabulary: np.ndarray | None = None
) -> SparseMatrix:
    """Compute the square root of each hashed term's or stem's frequency per 100 terms, for each text.

    Using rates normalises for text length. Twenty is added to each text's term count to smooth very short texts.
    """
    words = split_words(texts)
    terms = [
        _TERM_PATTERN.findall(word.casefold()) for word in words.distinct.to_pylist()
    ]
    term_counts = np.fromiter(map(len, terms), np.int32, len(terms))
    hashes = np.fromiter(
        chain.from_iterable(map(_term_hashes, chain.from_iterable(terms))), np.uint32
    )
    is_feature = hashes > 0 if vocabulary is None else np.isin(hashes, vocabulary)
    hashes_per_word = build_list_array(
        sizes_to_offsets(is_feature)[2 * sizes_to_offsets(term_counts)],
        hashes[is_feature],
    )
    sizes, occurrences = flatten_lists(words.per_text(hashes_per_word))
    packed_keys, counts = np.unique(
        sizes_to_segment_ids(sizes).astype(np.int64) << 32 | occurrences,
        return_counts=True,
    )
    rows = packed_keys >> 32
    lengths = np.diff(sizes_to_offsets(term_counts[words.codes])[words.bounds])
    rates = np.sqrt(100 * counts / (lengths[rows] + 20), dtype=np.float32)
    return SparseMatrix(len(texts), rows, packed_keys.astype(np.uint32), rates)


def _term_hashes(term: str) -> tuple[int, int]:
    """Return the hashes of a term and its stem. The stem hash is 0 if the term is too short to have one."""
    return crc32(term.encode()), (
        crc32(term[:_STEM_LENGTH].encode(), 1) if len(term) >= _STEM_LENGTH else 0
    )


def _prepare_labels(
    labels: DataFrame, categories: Sequence[str], id_col: str
) -> DataFrame:
    """Aggregate to one `labels` array per id, with NaN for missing labels."""
    label_exprs = [
        F.max(F.col(quote_identifier(name)).cast("boolean")).cast("double")
        for name in categories
    ]
    aggregated_df = labels.groupBy(normalize_id(id_col).alias("doc_id")).agg(
        F.when(
            F.coalesce(*label_exprs).isNotNull(),
            F.array(*(F.coalesce(expr, F.lit(np.nan)) for expr in label_exprs)),
        )
    )
    return aggregated_df.toDF("doc_id", "labels").dropna()


def _training_sample(
    texts_df: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Return features and labels for up to `max_docs` labelled documents with the smallest id hash (`draw`)."""
    hashed_df = checkpoint_to_shared_dir(
        labels.withColumn(
            "draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
        )
    )
    # Prefilter by hash before sorting, so the final task reads few rows regardless of the number of labels.
    candidates_df = hashed_df.where(
        F.col("draw") * hashed_df.count() <= 2 * max_docs + 100
    )
    sample_df = texts_df.join(
        F.broadcast(candidates_df.orderBy("draw").limit(max_docs)), "doc_id"
    )
    sample_df = sample_df.groupBy("doc_id", "draw", "labels").agg(
        F.min("text").alias("text")
    )

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            features = _text_features(batch["text"])
            bounds = np.searchsorted(features.rows, np.arange(len(batch) + 1))
            hashes = build_list_array(bounds, features.columns.view(np.int32))
            rates = build_list_array(bounds, features.values)
            yield batch.drop_columns("text").append_column(
                "hashes", hashes
            ).append_column("rates", rates)

    schema = "draw double, labels array<double>, content long, hashes array<int>, rates array<float>"
    examples_df = sample_df.select(
        "draw", "labels", F.xxhash64("text").alias("content"), "text"
    )
    return checkpoint_to_shared_dir(examples_df.mapInArrow(extract_features, schema))


def _limit_to_feature_budget(sample_df: DataFrame, max_features: int) -> DataFrame:
    """Keep documents in `draw` order while their cumulative feature count is within `max_features`."""
    sizes = sorted(sample_df.select("draw", F.size("hashes")).collect())
    cutoff = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_features, "right"
    )
    return (
        sample_df
        if cutoff == len(sizes)
        else sample_df.where(F.col("draw") < sizes[cutoff].draw)
    )


def _recurring_features(sample: pa.Table) -> tuple[np.ndarray, SparseMatrix]:
    """Return the vocabulary of hashes found in at least two documents, and the feature matrix restricted to it."""
    batches = sample.to_batches() or [pa.RecordBatch.from_pylist([], sample.schema)]
    hashes = np.concatenate(
        [flatten_lists(batch["hashes"])[1] for batch in batches]
    ).view(np.uint32)
    hashes.sort()
    repeated_hashes = hashes[1:][hashes[1:] == hashes[:-1]]
    vocabulary = repeated_hashes[run_bounds(repeated_hashes)[:-1]]
    # Fill the matrix batch by batch to keep at most two copies of the sample in memory.
    coo_arrays = [
        np.empty(len(repeated_hashes) + len(vocabulary), dtype)
        for dtype in (np.int32, np.int32, np.float32)
    ]
    row_offset = write_offset = 0
    for batch in batches:
        sizes, batch_hashes = flatten_lists(batch["hashes"])
        columns = (
            pc.index_in(batch_hashes.view(np.uint32), pa.array(vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        matched_indices = np.flatnonzero(columns >= 0)
        for target, source in zip(
            coo_arrays,
            (
                row_offset + sizes_to_segment_ids(sizes),
                columns,
                flatten_lists(batch["rates"])[1],
            ),
        ):
            target[write_offset : write_offset + len(matched_indices)] = source[
                matched_indices
            ]
        row_offset = row_offset + len(batch)
        write_offset = write_offset + len(matched_indices)
    return vocabulary, SparseMatrix(len(sample), *coo_arrays)


def _fit_category_classifier(
    category: str,
    features: SparseMatrix,
    num_features: int,
    earlier_probs: np.ndarray,
    labels: np.ndarray,
) -> CategoryClassifier:
    """Fit logistic regression on the significant features, scaled by log-count ratio (Wang and Manning, 2012)."""
    if not (np.any(labels == 1) and np.any(labels == 0)):
        return CategoryClassifier(
            category,
            np.zeros(num_features),
            np.zeros(earlier_probs.shape[1]),
            np.inf if np.any(labels == 1) else -np.inf,
        )
    counts = np.array(
        [
            np.bincount(
                features.columns[(labels == y)[features.rows]], minlength=num_features
            )
            for y in (0, 1)
        ]
    )
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = class_proportions * np.maximum(counts.sum(axis=0), 1)
    is_significant = (
        2 * np.sum(counts * np.log(np.maximum(counts, 1) / expected), axis=0)
        >= _MIN_CHI_SQUARED
    )
    scales = np.abs(
        np.diff(np.log1p(counts[:, is_significant] / class_proportions), axis=0)[0]
    )

    inputs = features.entries(is_significant[features.columns])
    columns = sizes_to_offsets(is_significant)[inputs.columns]
    inputs = inputs._replace(columns=columns, values=inputs.values * scales[columns])
    coefficients, earlier_weights, intercept = fit_logistic(
        inputs, len(scales), earlier_probs, labels, _L2_PENALTY
    )
    feature_weights = np.zeros(num_features)
    feature_weights[is_significant] = coefficients * scales
    return CategoryClassifier(category, feature_weights, earlier_weights, intercept)
