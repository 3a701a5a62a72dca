"""Predict the probability that an event is an exceedance from the torque in the preceding minute."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.models.features import (
    constant_model,
    build_feature_stages,
    compute_feature_bounds,
)
from saltwing.operators.events import graded_events, is_exceedance
from saltwing.operators.series import extract_chunks
from saltwing.operators.time_joins import Span, join_span_statistics
from saltwing.schema import MINUTE_MS, TORQUE

FEATURES = ("mean", "high", "low")


def examples(
    cells: DataFrame, series_rows: DataFrame, lookback_ms: int = MINUTE_MS
) -> DataFrame:
    """Return `label` and features for events with a valid exceedance cell and a torque point in the lookback window."""
    events = (
        graded_events(cells)
        .withColumn("label", is_exceedance())
        .where("label IS NOT NULL")
    )
    enriched = join_span_statistics(
        events, extract_chunks(series_rows, [TORQUE]), {"torque": Span(-lookback_ms, 0)}
    )
    return enriched.select(
        "row_key", "optime_ms", "label", *(f"torque.{name}" for name in FEATURES)
    )


def train(training_df: DataFrame, path: str) -> None:
    """Fit a logistic regression and save it to a new directory. With fewer than two classes, use the smoothed base rate."""
    total, positives = _count_labels(training_df)
    if 0 < positives < total:
        regression = LogisticRegression(labelCol="target", regParam=0.01, tol=1e-4)
        stages = [
            *build_feature_stages(compute_feature_bounds(training_df, FEATURES)),
            regression,
        ]
        model = Pipeline(stages=stages).fit(
            training_df.withColumn("target", F.col("label").cast("double"))
        )
    else:
        model = constant_model("score", (positives + 1) / (total + 2))
    model.save(path)


def score(df: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `score`, from 0 to 1."""
    scored = PipelineModel.load(path).transform(df)
    probability = (
        F.col("score")
        if "score" in scored.columns
        else vector_to_array("probability")[1]
    )
    return scored.select(*df.columns, probability.alias("score"))


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the example and exceedance counts, and the area under the ROC curve if both classes are present."""
    total, positives = _count_labels(scored)
    auc = None
    if 0 < positives < total:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="score")
        auc = evaluator.evaluate(scored.select("score", F.col("label").cast("double")))
    return {"examples": total, "exceedances": positives, "area_under_roc": auc}


def _count_labels(df: DataFrame) -> tuple[int, int]:
    return tuple(df.agg(F.count("*"), F.count_if("label")).first())
