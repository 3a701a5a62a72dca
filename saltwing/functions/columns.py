"""General-purpose Column and DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Predicate pushdown inlines projected expressions into filters, which would re-parse a line or key for every
    reference. Emitting the columns from a generator blocks that pushdown. It also preserves code generation when
    the columns feed a higher-order function, which would otherwise evaluate its entire argument in interpreted mode.
    """
    struct_df = df.withColumn("_computed", named_struct(**columns))
    return struct_df.select("*", F.inline(F.array("_computed"))).drop("_computed")


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of the conditions that are true, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def bucket_index(position: Column, width: int) -> Column:
    """Return the index of the fixed-width bucket containing `position`. Negative positions get negative indices."""
    return F.floor(position / width)


def key_hex(name: str = "key_hex") -> Column:
    """Format the row key as uppercase hex for reports."""
    return F.hex("row_key").alias(name)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_non_null_columns(df: DataFrame) -> Column:
    """Count the non-null columns in each row."""
    return F.expr(
        " + ".join(f"int({quote_identifier(name)} IS NOT NULL)" for name in df.columns)
        or "0"
    )


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
