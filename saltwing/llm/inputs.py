"""Normalize text and vector inputs to the schemas that the operators expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import quote_identifier


def normalize_id(id_col: str) -> Column:
    return F.col(quote_identifier(id_col)).cast("long")


def normalize_text(text_col: str) -> Column:
    return F.coalesce(
        F.make_valid_utf8(F.col(quote_identifier(text_col)).cast("string")), F.lit("")
    )


def prepare_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project each row to `doc_id` and a non-null, valid UTF-8 `text`."""
    return docs.select(
        normalize_id(id_col).alias("doc_id"), normalize_text(text_col).alias("text")
    )


def prepare_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one (`vec_id`, `vector`) row per ID. The vector is null unless all of its components are finite.

    Rows with the same ID, including null IDs, are deduplicated by keeping the maximum vector.
    """
    is_float32 = df.select(quote_identifier(vector_col)).dtypes[0][1] == "array<float>"
    vector = F.col(quote_identifier(vector_col)).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    # Spark orders NaN above infinity, and a null component makes the whole condition null.
    is_finite = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    return df.groupBy(normalize_id(id_col).alias("vec_id")).agg(
        F.max(F.when(is_finite, vector)).alias("vector")
    )
