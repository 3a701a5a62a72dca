"""Cluster operations into usage types by torque profile, so that similar operations can be compared."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.operators.ordering import RunningAggregate, with_position
from saltwing.operators.quantiles import compute_series_quantiles
from saltwing.operators.series import extract_chunks
from saltwing.schema import MINUTE_MS, OPERATION_KEYS, TORQUE
from saltwing.sources.files import HadoopFileSystem

FEATURES = ("median_torque", "spread", "minutes")

# Clustering stops once at most this fraction of operations would be reassigned.
CONVERGENCE_TOLERANCE = 0.01


@dataclass(frozen=True)
class UsageModel:
    """Feature scaling parameters and the cluster centroids in scaled units."""

    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def save(self, spark: SparkSession, path: str) -> None:
        HadoopFileSystem(spark).write_json(path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UsageModel:
        return cls(**HadoopFileSystem(spark).read_json(path))

    def scaled(self) -> list[str]:
        """Return a SQL expression for each scaled feature. Constant features scale to 0."""
        return [
            f"(({name} - {mean!r}D) / {stddev!r}D)" if stddev else "0D"
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]

    def cluster(self) -> Column:
        """Return the index of the nearest centroid."""
        distances = ", ".join(
            " + ".join(
                f"pow({feature} - {value!r}D, 2)"
                for feature, value in zip(self.scaled(), centroid)
            )
            for centroid in self.centres
        )
        return F.expr(
            f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
        )


def torque_profiles(series_rows: DataFrame) -> DataFrame:
    """Return the exact median, interquartile range and duration in minutes of each operation's torque series."""
    return compute_series_quantiles(
        extract_chunks(series_rows, [TORQUE]), lower=0.25, median_torque=0.5, upper=0.75
    ).select(
        *OPERATION_KEYS,
        "median_torque",
        (F.col("upper") - F.col("lower")).alias("spread"),
        ((F.col("last_ms").cast("long") - F.col("first_ms")) / MINUTE_MS).alias(
            "minutes"
        ),
    )


def fit(profiles: DataFrame, num_clusters: int = 4) -> UsageModel:
    """Fit k-means on materialized profiles, initialized from equal-sized groups ordered by median torque.

    This initialization needs no random seed, and since k-means never increases the within-cluster variance, the result
    is at least as compact as those groups. Each centroid update is one aggregation that returns a row per cluster.
    """
    stddev_exprs = (
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        for name in FEATURES
    )
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, FEATURES)), F.array(*stddev_exprs)
    ).first()
    model = UsageModel(means, stddevs, [[0.0] * len(FEATURES)] * num_clusters)
    ranked = with_position(
        profiles,
        [],
        ["median_torque", *OPERATION_KEYS],
        operations=RunningAggregate("sum", F.lit(1), "all"),
    )
    model = _update_centroids(
        model, ranked, F.expr(f"(position - 1) * {num_clusters} DIV operations")
    )
    while True:
        updated_model = _update_centroids(model, profiles, model.cluster())
        reassigned_fraction = profiles.agg(
            F.avg((updated_model.cluster() != model.cluster()).cast("int"))
        ).first()[0]
        if not reassigned_fraction or reassigned_fraction <= CONVERGENCE_TOLERANCE:
            return model
        model = updated_model


def _update_centroids(
    model: UsageModel, profiles: DataFrame, cluster: Column
) -> UsageModel:
    """Set each centroid to the mean of its cluster. Empty clusters keep their previous centroid."""
    mean = F.array(*(F.expr(f"avg({feature})") for feature in model.scaled()))
    cluster_means = dict(profiles.groupBy(cluster.alias("cluster")).agg(mean).collect())
    return replace(
        model,
        centres=[
            cluster_means.get(index, centroid)
            for index, centroid in enumerate(model.centres)
        ],
    )
