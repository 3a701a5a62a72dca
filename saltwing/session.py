"""SparkSession creation and tuning for the library's jobs. None of these settings affect results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from saltwing.sources.files import HadoopFileSystem

# Defaults that apply only where the session has no explicit value.
TUNING_DEFAULTS = {
    # A million cells fit into about 3 MB of Parquet, so Spark's minimum split size of 4 MiB would leave cores idle.
    "spark.sql.files.openCostInBytes": "512k",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark estimates sizes from file sizes, but cells and packed series are dozens of times larger in memory.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
}

# Compressed input bytes per initial shuffle partition, and a cap on the count. AQE coalesces small partitions.
INPUT_BYTES_PER_PARTITION = 64 << 20
MAX_PARTITIONS = 100_000

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Settings that `get_session` applies at session startup.
STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One micro-batch overflows the default codegen cache of 100 classes, forcing the next to recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Prevents threads that share a session from unsetting each other's temporary settings.
_temporary_settings_lock = Lock()


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("saltwing").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, TUNING_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def tune_session(spark: SparkSession, *inputs: str) -> None:
    """Apply `TUNING_DEFAULTS`, and raise the shuffle partition count if the size of the input paths requires it.

    Intended for the session owner, such as a CLI command. Jobs and operators never call it.
    """
    apply_default_settings(spark, TUNING_DEFAULTS)
    if spark.conf.get(INITIAL_PARTITIONS, None) is None:
        partitions = min(
            sum(map(HadoopFileSystem(spark).size, inputs)) // INPUT_BYTES_PER_PARTITION,
            MAX_PARTITIONS,
        )
        # The configured count presumably suits the available cores, so override it only if it is far too low.
        if partitions > 4 * int(spark.conf.get(SHUFFLE_PARTITIONS)):
            spark.conf.set(INITIAL_PARTITIONS, partitions)


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the same config plus the given overrides. DataFrames it reads keep those overrides."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply defaults with `apply_default_settings` for the duration of a `with` block."""
    with _temporary_settings_lock:
        applied_keys = apply_default_settings(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)
