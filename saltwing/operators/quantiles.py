"""Exact quantiles of each series' valid values. Quantile q of n values is the value at rank ceil(q * n)."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import with_columns_computed_once
from saltwing.operators.hot_groups import apply_with_skew_handling, find_long_series
from saltwing.operators.ordering import (
    RunningAggregate,
    with_range_blocks,
    with_running_aggregates,
)
from saltwing.operators.series import build_valid_curves, good_points
from saltwing.schema import SERIES_KEYS


def compute_series_quantiles(chunks: DataFrame, **shares: float) -> DataFrame:
    """Compute the `good_points` count, `first_ms`, `last_ms` and named quantiles for each series with valid points."""
    return apply_with_skew_handling(
        find_long_series(chunks),
        partial(_compute_quantiles_by_array_sort, shares),
        partial(_compute_quantiles_by_block_rank, shares),
        chunks,
    )


def _compute_quantiles_by_array_sort(
    shares: Mapping[str, float], chunks: DataFrame
) -> DataFrame:
    curves = with_columns_computed_once(
        build_valid_curves(chunks), ascending=F.sort_array("readings")
    )
    count = F.size("ascending")
    ranks = {
        name: F.ceil(count * probability).cast("int")
        for name, probability in shares.items()
    }
    return curves.where(count > 0).select(
        *SERIES_KEYS,
        count.cast("long").alias("good_points"),
        F.array_min("offsets").alias("first_ms"),
        F.array_max("offsets").alias("last_ms"),
        *(F.element_at("ascending", rank).alias(name) for name, rank in ranks.items()),
    )


def _compute_quantiles_by_block_rank(
    shares: Mapping[str, float], chunks: DataFrame
) -> DataFrame:
    frequency = F.col("copies")
    value_counts = (
        good_points(chunks)
        .groupBy(*SERIES_KEYS, "reading")
        .agg(
            F.count("*").alias("copies"),
            F.min("offset_ms").alias("first_ms"),
            F.max("offset_ms").alias("last_ms"),
        )
    )
    running_counts = {
        "below": RunningAggregate("sum", frequency),
        "total": RunningAggregate("sum", frequency, "all"),
    }
    ranked = with_running_aggregates(
        with_range_blocks(value_counts, [*SERIES_KEYS, "reading"]),
        SERIES_KEYS,
        ["reading"],
        **running_counts,
    )

    def compute_quantile(probability: float) -> Column:
        return F.min(
            F.when(
                F.col("below") + frequency >= F.col("total") * probability,
                F.col("reading"),
            )
        )

    return ranked.groupBy(*SERIES_KEYS).agg(
        F.sum(frequency).alias("good_points"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        *(
            compute_quantile(probability).alias(name)
            for name, probability in shares.items()
        ),
    )
