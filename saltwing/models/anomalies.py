"""Rank operations by how anomalous their sensor series are for the aircraft."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import named_struct
from saltwing.operators.events import graded_events, is_exceedance
from saltwing.operators.ordering import with_position
from saltwing.operators.quantiles import compute_series_quantiles
from saltwing.operators.series import point_count
from saltwing.schema import AIRCRAFT_KEYS, OPERATION_KEYS, SERIES_KEYS
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Minimum operations per signal to use an aircraft's own baseline. Below this, fall back to the fleet baseline.
MIN_AIRCRAFT_OPERATIONS = 5

# The interquartile range of a normal distribution, in standard deviations.
_STANDARD_NORMAL_IQR = 1.349


def score_operations(chunks: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per operation with data points, ranked by `position` with the most anomalous first.

    Each series has three features: median (`level`), interdecile range (`swing`) and fraction of `unusable` points.
    Each feature gets a robust z-score against its baseline, and `score` is the root mean square of an operation's
    z-scores. `top_signal` and `top_trait` point an inspector to the largest deviation, and `exceedances` counts the
    exceedance events reported by the aircraft itself.
    """
    features = checkpoint_to_shared_dir(_extract_features(chunks))
    aircraft, fleet = F.col("own"), F.col("of_fleet")
    with_baselines = features.join(
        _compute_peer_baseline(features, AIRCRAFT_KEYS, "own"),
        [*AIRCRAFT_KEYS, "id", "trait"],
    ).join(
        _compute_peer_baseline(features, ["fleet"], "of_fleet"),
        ["fleet", "id", "trait"],
    )
    has_enough_history = aircraft["operations"] >= MIN_AIRCRAFT_OPERATIONS
    centre = F.when(has_enough_history, aircraft["centre"]).otherwise(fleet["centre"])
    # A small sample can have low variance by chance, so floor the scale at half the fleet's.
    scale = F.when(
        has_enough_history, F.greatest(aircraft["scatter"], fleet["scatter"] / 2)
    ).otherwise(fleet["scatter"])
    z_score = F.coalesce(F.try_divide(F.col("value") - centre, scale), F.lit(0.0))
    deviation = named_struct(
        size=F.abs(z_score),
        top_signal=F.col("id"),
        top_trait=F.col("trait"),
        top_deviation=z_score,
    )
    scores = with_baselines.groupBy(*OPERATION_KEYS).agg(
        F.sqrt(F.avg(z_score * z_score)).alias("score"),
        F.count_if(F.col("trait") == "unusable").alias("signals"),
        F.max(deviation).alias("worst"),
    )
    exceedance_counts = (
        graded_events(cells)
        .groupBy(*OPERATION_KEYS)
        .agg(F.count_if(is_exceedance()).alias("exceedances"))
    )
    enriched = (
        scores.join(exceedance_counts, OPERATION_KEYS, "left")
        .fillna(0, "exceedances")
        .withColumn("calm", -F.col("score"))
    )
    ranked = with_position(enriched, [], ["calm", *OPERATION_KEYS])
    return ranked.select(
        "position", *OPERATION_KEYS, "score", "signals", "worst.*", "exceedances"
    ).drop("size")


def _extract_features(chunks: DataFrame) -> DataFrame:
    point_counts = (
        chunks.groupBy(*SERIES_KEYS)
        .agg(F.sum(point_count()).alias("points"))
        .where("points > 0")
    )
    series = point_counts.join(
        compute_series_quantiles(chunks, low=0.1, middle=0.5, high=0.9),
        SERIES_KEYS,
        "left",
    )
    features = {
        "level": F.col("middle"),
        "swing": F.col("high") - F.col("low"),
        "unusable": 1 - F.coalesce("good_points", F.lit(0)) / F.col("points"),
    }
    return (
        series.withColumns(features)
        .unpivot(SERIES_KEYS, list(features), "trait", "value")
        .where("value IS NOT NULL")
    )


def _compute_peer_baseline(
    features: DataFrame, group_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute each feature's median and scale per group. The IQR alone collapses when most values are equal."""
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75])
    scale = F.greatest(
        (quartiles[2] - quartiles[0]) / _STANDARD_NORMAL_IQR, F.stddev_pop("value") / 2
    )
    baseline = named_struct(operations=F.count("*"), centre=quartiles[1], scatter=scale)
    return features.groupBy(*group_keys, "id", "trait").agg(baseline.alias(output_col))
