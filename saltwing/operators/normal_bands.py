"""Compute each signal's normal band by iteratively removing outliers (sigma clipping)."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saltwing.sources.key_sets import broadcast_if_small
from saltwing.sources.workspace import checkpoint_to_shared_dir

# Pickle this module by value so executors can run `_sigma_clip` without the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND_KEYS = ["fleet", "id"]
HISTOGRAM_BINS = 1 << 16

# Moments lose precision once the remaining values span fewer bins than this, so the histogram is rebuilt.
_MIN_BINS_SPANNED = 8

# Prevents floating-point error from clipping a value that lies exactly on the threshold.
_TOLERANCE = 1 + 1e-12

_BAND_SCHEMA = (
    "fleet string, id string, points bigint, kept bigint, mean_reading double, stddev_reading double, "
    "low double, high double, settled boolean"
)


def compute_normal_bands(
    points: DataFrame, num_stddevs: float = 3.0, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Sigma-clip each fleet and signal until all values are within `num_stddevs` standard deviations of their mean.

    The result is exact. Points are read once and aggregated into counts per distinct value. Each iteration builds a
    histogram of a group's remaining values and clips it while the thresholds fall between bins; a threshold inside a
    bin is deferred to the next iteration. Each task therefore holds a bounded histogram, never the whole group.
    """
    if bins < 2 * _MIN_BINS_SPANNED or num_stddevs < 1:
        raise ValueError(
            f"clipping needs at least {2 * _MIN_BINS_SPANNED} bins and one deviation"
        )

    def clip(histogram: pd.DataFrame) -> pd.DataFrame:
        return histogram.iloc[:1][[*BAND_KEYS, "points"]].assign(
            **_sigma_clip(histogram.sort_values("origin"), num_stddevs)
        )

    value_counts = checkpoint_to_shared_dir(
        points.groupBy(*BAND_KEYS, "reading").agg(F.count("*").alias("copies"))
    )
    initial_aggs = (
        F.sum("copies").alias("points"),
        F.min("reading").alias("low"),
        F.max("reading").alias("high"),
    )
    converged = None
    pending = checkpoint_to_shared_dir(
        value_counts.groupBy(*BAND_KEYS).agg(*initial_aggs)
    )
    while True:
        clipped = (
            _build_histograms(value_counts, pending, bins)
            .groupBy(*BAND_KEYS)
            .applyInPandas(clip, _BAND_SCHEMA)
        )
        bands = checkpoint_to_shared_dir(
            clipped
            if converged is None
            else clipped.unionByName(converged.repartition(*BAND_KEYS))
        )
        converged = bands.where("settled")
        pending = bands.where("NOT settled")
        if pending.isEmpty():
            return bands.drop("settled")


def _build_histograms(
    value_counts: DataFrame, bands: DataFrame, bins: int
) -> DataFrame:
    """Build equal-width bins for each band, with the count, min, max and first two moments about each bin's origin."""
    reading = F.col("reading")
    low = F.col("low")
    width = F.col("width")
    count = F.col("copies")
    bounds = bands.select(
        *BAND_KEYS,
        "points",
        "low",
        "high",
        ((F.col("high") - low) / bins).alias("width"),
    )
    origin = (
        low + F.coalesce(F.floor(F.try_divide(reading - low, width)), F.lit(0)) * width
    )
    in_band = value_counts.join(broadcast_if_small(bounds), BAND_KEYS).where(
        "reading BETWEEN low AND high"
    )
    offset = reading - F.col("origin")
    binned = in_band.withColumn("origin", origin).groupBy(
        *BAND_KEYS, "points", "width", "origin"
    )
    return binned.agg(
        F.sum(count).alias("copies"),
        F.min(reading).alias("least"),
        F.max(reading).alias("greatest"),
        F.sum(count * offset).alias("shifts"),
        F.sum(count * offset * offset).alias("squares"),
    )


def _sigma_clip(histogram: pd.DataFrame, num_stddevs: float) -> dict:
    """Sigma-clip a sorted histogram until it converges or its bins are too coarse to continue."""
    counts, bin_min, bin_max = (
        histogram[name].to_numpy() for name in ("copies", "least", "greatest")
    )
    mean_offsets = histogram["shifts"].to_numpy() / counts
    means = histogram["origin"].to_numpy() + mean_offsets
    variances = np.maximum(
        histogram["squares"].to_numpy() / counts - mean_offsets**2, 0
    )
    mask = np.ones(len(histogram), bool)
    while True:
        low, high = bin_min[mask][0], bin_max[mask][-1]
        band = {
            "kept": counts[mask].sum(),
            "mean_reading": low,
            "stddev_reading": 0.0,
            "low": low,
            "high": high,
        }
        if high - low <= _MIN_BINS_SPANNED * histogram["width"].iloc[0]:
            return band | {"settled": low == high}
        mean = np.average(means[mask], weights=counts[mask])
        stddev = np.sqrt(
            np.average(
                variances[mask] + (means[mask] - mean) ** 2, weights=counts[mask]
            )
        )
        lower_bound = mean - num_stddevs * stddev * _TOLERANCE
        upper_bound = mean + num_stddevs * stddev * _TOLERANCE
        if lower_bound <= low and high <= upper_bound:
            return band | {
                "mean_reading": mean,
                "stddev_reading": stddev,
                "settled": True,
            }
        mask &= (bin_max >= lower_bound) & (bin_min <= upper_bound)
        low, high = bin_min[mask][0], bin_max[mask][-1]
        if low < lower_bound or high > upper_bound:
            return band | {
                "low": max(low, lower_bound),
                "high": min(high, upper_bound),
                "settled": False,
            }
