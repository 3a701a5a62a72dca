"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, secret redaction and sequence packing.

Each stage consumes the output of the previous one. All stages except packing preserve the input schema, including
any extra columns, and every stage accepts empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltwing.llm.jobs import build_packed_chunks, read_table, train_toxicity_model
from saltwing.llm.secret_scan import redact_secrets
from saltwing.llm.simhash import drop_near_duplicates
from saltwing.llm.toxicity import drop_toxic
from saltwing.sources.workspace import new_scratch_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labels.

    Null and empty texts have no predictive tokens, and nothing is dropped if there are no toxic training examples.
    Duplicate rows get the same prediction.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir), ["toxic"])


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the lowest id in each cluster.

    Documents are linked when their fingerprints over three-word shingles are within Hamming distance 3. Null and
    empty texts form one cluster, duplicate rows are kept once, and rows with a null id are always kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact plaintext and encoded secrets and update `n_chars`. Rows with no secrets or null text are unchanged."""
    return redact_secrets(
        docs, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows, returning chunks with their tokens. Null text yields only the EOS token."""
    return build_packed_chunks(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash_near_dedup", without_near_copies),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materialising each result as Parquet in a shared scratch directory."""
    scratch_dir = new_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
