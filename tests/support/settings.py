"""Test settings that force small inputs through the code paths used for large inputs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from saltwing.operators import hot_groups
from saltwing.sources import exports, key_sets

# Dataset fixture names. The edge-case dataset (`awkward`) always runs under `cluster_like`.
DATASETS = ["sample", "awkward", "empty"]

_CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@contextmanager
def cluster_like(spark: SparkSession, wanted: bool = True) -> Iterator[None]:
    """Disable partition coalescing and broadcast joins, and lower the repartitioning and skew thresholds."""
    if not wanted:
        yield
        return
    original_conf = {key: spark.conf.get(key) for key in _CLUSTER_LIKE_CONF}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(key_sets, "MAX_BROADCAST_BYTES", -1)
        patch.setattr(exports, "MIN_DEALT_BYTES", 0)
        patch.setattr(hot_groups, "MAX_POINTS_IN_ROW", 25)
        try:
            for key, value in _CLUSTER_LIKE_CONF.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)
