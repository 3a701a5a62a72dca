"""Built-in corpus jobs. Each takes a session and a folder with `documents`, `labels` and `embeddings` as Parquet."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.llm import bpe, secret_scan, toxicity
from saltwing.llm.license_templates import (
    LICENSES,
    LICENSE_CATEGORIES,
    standard_templates,
)
from saltwing.llm.licenses import find_licenses
from saltwing.llm.merges import Vocabulary
from saltwing.llm.packing import pack_documents
from saltwing.llm.search import quantise_vectors, top_k
from saltwing.llm.sharding import assign_shards, shard_for_key
from saltwing.llm.simhash import fingerprint_components, compute_fingerprints
from saltwing.llm.vector_dedup import find_near_duplicate_vectors
from saltwing.sources.exports import get_export_path
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Token ID appended to every packed document.
END_OF_DOCUMENT = 0

# DuckDB SQL equivalent of `nearest_vectors`.
NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS weights
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.weights, c.weights)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(get_export_path(folder, name))


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in a local folder, defaulting to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(folder) / filename)


def train_toxicity_model(spark: SparkSession, folder: str) -> toxicity.ClassifierChain:
    """Train a classifier chain on the dataset's labels, predicting `junk` first and then `toxic`."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", (F.col("quality") == 0).alias("junk"), "toxic"
    )
    return toxicity.train_chain(
        read_table(spark, folder, "documents"), labels, ["junk", "toxic"]
    )


def build_packed_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return document chunks, with tokens and checksums, packed into sequences of up to 1,024 byte-level BPE tokens."""
    chunks = pack_documents(
        docs,
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
        END_OF_DOCUMENT,
    )
    return chunks.select(
        *(
            "doc_id",
            "start",
            "length",
            F.crc32("tokens").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "window", "step_id", "device", "tokens"),
    )


def nearest_vectors(
    spark: SparkSession, folder: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top-k neighbors by quantized inner product for each embedding whose ID is a multiple of `every`."""
    sparse_vectors = checkpoint_to_shared_dir(
        quantise_vectors(read_table(spark, folder, "embeddings"))
    )
    return top_k(sparse_vectors.where(F.col("vec_id") % every == 0), sparse_vectors, k)


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's hex SimHash fingerprint and the minimum ID of its near-duplicate cluster."""
    components = fingerprint_components(
        compute_fingerprints(read_table(spark, folder, "documents"))
    )
    return components.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the secrets in each document without exposing their values.

    The counts by kind and `base_sha256` cover plaintext secrets. `spans` also includes the `n_wrapped` encoded ones.
    """

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)),
            ",",
        )

    def count_by_kind(kind: str) -> Column:
        return (
            F.size(F.filter("plain", lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    scanned = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    return scanned.withColumn(
        "plain", F.filter("findings", lambda x: F.size(x.layers) == 0)
    ).select(
        "doc_id",
        *map(count_by_kind, secret_scan.RULES),
        F.sha2(format_spans(F.col("plain")), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        (F.size("findings") - F.size("plain")).cast("long").alias("n_wrapped"),
    )


def toxicity_scores(
    spark: SparkSession, folder: str, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train on the labeled documents, then score every document and flag it as toxic or kept."""
    scored = toxicity.score_toxicity(
        read_table(spark, folder, "documents"), train_toxicity_model(spark, folder)
    )
    toxic_prob = F.col("probabilities")["toxic"]
    junk_prob = F.col("probabilities")["junk"]
    return scored.select(
        "doc_id",
        (toxic_prob >= threshold).alias("toxic"),
        toxic_prob.alias("toxic_probability"),
        junk_prob.alias("junk_probability"),
        (toxic_prob < threshold).alias("kept"),
    )


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses detected in each document, their positions, and the most restrictive license category."""
    docs = read_table(spark, folder, "documents")
    category_rank = F.map_from_arrays(
        F.lit(list(LICENSES)),
        F.lit([LICENSE_CATEGORIES.index(x.terms) for x in LICENSES.values()]),
    )
    doc_licenses = (
        find_licenses(docs, standard_templates(spark))
        .groupBy("doc_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("license", "containment", "first_word", "last_word")
                )
            ).alias("found"),
            F.get(
                F.lit(list(LICENSE_CATEGORIES)), F.max(category_rank[F.col("license")])
            ).alias("terms"),
        )
    )
    matches = F.coalesce("found", F.array())
    return (
        docs.select("doc_id")
        .join(doc_licenses, "doc_id", "left")
        .select(
            "doc_id",
            F.size(matches).alias("n_licenses"),
            F.array_join(matches["license"], ",").alias("licenses"),
            "terms",
            matches.alias("matches"),
        )
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of at least 0.95 and keep the minimum ID in each cluster."""
    return find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def packing_layout(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return build_packed_chunks(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("tokens")


def token_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and report the token count and digests of both outputs."""
    vocabulary = Vocabulary.read(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return bpe.encode(
        read_table(spark, folder, "documents"), vocabulary, round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Assign each document a shard and slot by ID, and compute its target shard if one more shard were added.

    `size` is the text length in bytes plus a separator. `law` records that the shard depends only on the key.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(records, shards).withColumn(
        "grown_shard", shard_for_key(F.col("doc_id"), shards + 1)
    )
