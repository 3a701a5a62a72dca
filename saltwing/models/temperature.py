"""Estimate turbine temperature from other signals, to substitute for a failed sensor or detect sensor drift."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.models.features import (
    constant_model,
    build_feature_stages,
    compute_feature_bounds,
)
from saltwing.operators.series import good_points, extract_chunks
from saltwing.operators.series_stats import minute_no
from saltwing.schema import (
    AIRCRAFT_KEYS,
    OPERATION_KEYS,
    ROTOR_SPEED,
    TEMPERATURE,
    TORQUE,
    VIBRATION,
)

INPUT_SIGNALS = {"torque": TORQUE, "rotor_speed": ROTOR_SPEED, "vibration": VIBRATION}

# Per-aircraft offsets are shrunk towards zero, reaching half weight at this many minutes of data.
OFFSET_HALF_WEIGHT_MINUTES = 10


def examples(series_rows: DataFrame) -> DataFrame:
    """Return the mean inputs and `actual` temperature for each operation minute that has temperature and torque."""
    signals = {"actual": TEMPERATURE, **INPUT_SIGNALS}
    means = (
        F.avg(F.when(F.col("id") == signal, F.col("reading"))).alias(name)
        for name, signal in signals.items()
    )
    points = good_points(extract_chunks(series_rows, list(signals.values())))
    return (
        points.groupBy(*OPERATION_KEYS, minute_no())
        .agg(*means)
        .dropna(subset=["actual", "torque"])
    )


def train(training_df: DataFrame, path: str) -> None:
    """Fit a linear model and per-aircraft temperature offsets, excluding outliers, and save them to a new directory."""
    bounds = compute_feature_bounds(training_df, ["actual", *INPUT_SIGNALS])
    range_checks = [
        F.coalesce(name, F.lit(median)).between(low, high)
        for name, (low, median, high) in bounds.items()
    ]
    inliers = training_df.where(reduce(and_, range_checks, F.lit(True)))
    label_bounds = bounds.pop("actual", None)
    if label_bounds and label_bounds.low < label_bounds.high and not inliers.isEmpty():
        regression = LinearRegression(labelCol="actual", regParam=1e-3, solver="normal")
        model = Pipeline(stages=[*build_feature_stages(bounds), regression]).fit(
            inliers
        )
    else:
        model = constant_model(
            "prediction", label_bounds.median if label_bounds else 0.0
        )
    model.save(f"{path}/fleet")
    weight = F.count("*") / (F.count("*") + OFFSET_HALF_WEIGHT_MINUTES)
    offset = weight * F.percentile_approx(F.col("actual") - F.col("prediction"), 0.5)
    model.transform(inliers).groupBy(*AIRCRAFT_KEYS).agg(
        offset.alias("offset")
    ).write.parquet(f"{path}/aircraft")


def estimate(df: DataFrame, path: str) -> DataFrame:
    """Add the saved model's `estimate`, without using the `actual` column."""
    predictions = PipelineModel.load(f"{path}/fleet").transform(df)
    offsets = df.sparkSession.read.schema(
        "fleet string, sn string, offset double"
    ).parquet(f"{path}/aircraft")
    corrected = F.col("prediction") + F.coalesce("offset", F.lit(0.0))
    return predictions.join(offsets, AIRCRAFT_KEYS, "left").select(
        *df.columns, corrected.alias("estimate")
    )


def compute_error_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of examples and the median and mean absolute error."""
    error = F.abs(F.col("estimate") - F.col("actual"))
    metrics = predictions.agg(
        F.count("*").alias("examples"),
        F.percentile_approx(error, 0.5).alias("median_absolute_error"),
        F.avg(error).alias("mean_absolute_error"),
    )
    return metrics.first().asDict()
