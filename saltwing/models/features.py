"""Outlier clipping to protect linear models from spikes and error codes that were flagged as valid."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Values more than this many interquartile ranges beyond the quartiles are outliers (Tukey's outer fences).
IQR_MULTIPLIER = 3


class FeatureBounds(NamedTuple):
    """The outlier bounds and median of a column."""

    low: float
    median: float
    high: float


def compute_feature_bounds(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, FeatureBounds]:
    """Compute outlier bounds for each column that has at least one non-null value."""
    column_quartiles = df.agg(
        *(F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in columns)
    ).first()
    feature_bounds = {}
    for name, quartiles in zip(columns, column_quartiles):
        if quartiles:
            lower, median, upper = quartiles
            margin = IQR_MULTIPLIER * (upper - lower)
            feature_bounds[name] = FeatureBounds(lower - margin, median, upper + margin)
    return feature_bounds


def build_feature_stages(
    feature_bounds: Mapping[str, FeatureBounds],
) -> list[Transformer]:
    """Build pipeline stages that impute nulls with the median, clip values to their bounds and assemble `features`."""
    clipped_sql = ", ".join(
        f"least(greatest(coalesce({name}, {bounds.median!r}D), {bounds.low!r}D), {bounds.high!r}D) AS fenced_{name}"
        for name, bounds in feature_bounds.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {clipped_sql} FROM __THIS__"),
        VectorAssembler(
            inputCols=[f"fenced_{name}" for name in feature_bounds],
            outputCol="features",
        ),
    ]


def constant_model(column: str, value: float) -> PipelineModel:
    """Return a model that predicts a constant, as a fallback when the training data is insufficient."""
    return PipelineModel(
        [SQLTransformer(statement=f"SELECT *, {value!r}D AS {column} FROM __THIS__")]
    )
