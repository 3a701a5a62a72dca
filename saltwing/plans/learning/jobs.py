"""Jobs that train a model on the stored data, save it, and apply the saved model."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.models import anomalies, exceedance, temperature, usage
from saltwing.operators.series import extract_chunks
from saltwing.schema import OPERATION_KEYS
from saltwing.sources.exports import read_export
from saltwing.sources.files import HadoopFileSystem
from saltwing.sources.workspace import checkpoint_to_shared_dir, new_scratch_dir

log = logging.getLogger(__name__)

# Models are trained on operations that started before this cutoff and evaluated on the rest.
TRAINING_ENDS = datetime(2025, 5, 15, tzinfo=timezone.utc)


def operation_usage_clusters(
    spark: SparkSession, dataset: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster operations by intensity and duration, using k-means on their torque profiles.

    The scaling parameters and centroids are saved so that later operations can be assigned to the same clusters.
    """
    profiles = checkpoint_to_shared_dir(
        usage.torque_profiles(read_export(spark, dataset, "param_store"))
    )
    path = f"{new_scratch_dir(spark, 'usage-model')}/model.json"
    usage.fit(profiles, num_clusters).save(spark, path)
    return profiles.withColumn("cluster", usage.UsageModel.load(spark, path).cluster())


def exceedance_model(
    spark: SparkSession, dataset: str, training_cutoff: datetime = TRAINING_ENDS
) -> DataFrame:
    """Predict whether an event is an exceedance from the preceding minute of torque.

    The model is trained on operations before `training_cutoff` and scores events from the remaining operations. Its
    ROC AUC is logged and saved with the model.
    """
    cells = read_export(spark, dataset, "event_store")
    series_rows = read_export(spark, dataset, "param_store")
    train_df, test_df = _train_test_split(
        exceedance.examples(cells, series_rows), training_cutoff
    )
    output_dir = new_scratch_dir(spark, "exceedance-model")
    exceedance.train(train_df, f"{output_dir}/model")
    predictions = exceedance.score(test_df, f"{output_dir}/model")
    _report_metrics(spark, output_dir, exceedance.quality(predictions))
    return predictions.select(key_hex(), "label", "score")


def temperature_model(
    spark: SparkSession, dataset: str, training_cutoff: datetime = TRAINING_ENDS
) -> DataFrame:
    """Predict each minute's turbine temperature from torque, rotor speed and vibration.

    The estimate can substitute for a failed sensor, and its residual against `actual` reveals sensor drift. The model
    is trained on operations before `training_cutoff`; its test error on the rest is logged and saved with it.
    """
    train_df, test_df = _train_test_split(
        temperature.examples(read_export(spark, dataset, "param_store")),
        training_cutoff,
    )
    output_dir = new_scratch_dir(spark, "temperature-model")
    temperature.train(train_df, f"{output_dir}/model")
    predictions = temperature.estimate(test_df, f"{output_dir}/model")
    _report_metrics(spark, output_dir, temperature.compute_error_metrics(predictions))
    return predictions.select(*OPERATION_KEYS, "minute_no", "actual", "estimate")


def operation_anomaly_scores(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank operations for inspection by deviation from their aircraft's baseline, most anomalous first."""
    chunks = extract_chunks(read_export(spark, dataset, "param_store"))
    return anomalies.score_operations(
        chunks, read_export(spark, dataset, "event_store")
    )


def _train_test_split(
    examples: DataFrame, training_cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    checkpointed = checkpoint_to_shared_dir(examples)
    is_training = F.col("optime_ms") < F.unix_millis(F.lit(training_cutoff))
    return checkpointed.where(is_training), checkpointed.where(~is_training)


def _report_metrics(
    spark: SparkSession, output_dir: str, metrics: Mapping[str, float | None]
) -> None:
    HadoopFileSystem(spark).write_json(f"{output_dir}/quality.json", metrics)
    log.info("the model in %s gives %s on later operations", output_dir, metrics)
