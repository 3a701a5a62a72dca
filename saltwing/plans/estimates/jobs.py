"""Jobs that trade a small, known error for a much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltwing.functions.columns import key_hex
from saltwing.operators import estimates
from saltwing.operators.lines import judge_event_lines
from saltwing.operators.lookups import get_requested_keys
from saltwing.operators.series import extract_chunks
from saltwing.sources.exports import read_export, read_lines
from saltwing.sources.workspace import new_scratch_dir


def approx_fleet_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate the size of an event line backlog by fleet and month, using sketches instead of exact distinct counts.

    The estimates have a standard error of about 0.6%.
    """
    return estimates.estimate_fleet_counts(
        judge_event_lines(read_lines(spark, dataset, "event_lines"))
    )


def approx_hot_aircraft(
    spark: SparkSession, dataset: str, min_share: float = 0.015
) -> DataFrame:
    """Find aircraft that account for at least `min_share` of the event lines, and the regions they will overload."""
    return estimates.find_hot_aircraft(
        judge_event_lines(read_lines(spark, dataset, "event_lines")), min_share
    )


def approx_signal_quantiles(spark: SparkSession, dataset: str) -> DataFrame:
    """Estimate five percentiles per fleet and signal, to help choose axis ranges and alarm thresholds.

    Each estimate is a recorded value with a rank error of at most 0.05%.
    """
    return estimates.estimate_signal_quantiles(
        extract_chunks(read_export(spark, dataset, "param_store"))
    )


def approx_split_keys(
    spark: SparkSession, dataset: str, num_regions: int = 16
) -> DataFrame:
    """Propose region split keys that distribute the stored event keys evenly, to within about 1% of the table.

    Unlike salt boundaries, these can fall within a single aircraft's key range.
    """
    return estimates.propose_split_keys(
        read_export(spark, dataset, "event_store"), num_regions
    )


def approx_key_membership(spark: SparkSession, dataset: str) -> DataFrame:
    """Use a Bloom filter to flag the 'get' requests whose key may exist in the event table.

    There are no false negatives, and the false positive rate is about 0.4%.
    """
    path = new_scratch_dir(spark, "key-filter")
    estimates.write_bloom_filter(read_export(spark, dataset, "event_store"), path)
    requested_keys = get_requested_keys(
        read_export(spark, dataset, "key_requests")
    ).where("row_key IS NOT NULL")
    return estimates.probe_bloom_filter(requested_keys, "row_key", path).select(
        "request_id", key_hex(), "maybe_present"
    )
