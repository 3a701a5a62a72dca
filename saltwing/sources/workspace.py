"""Room for intermediate results in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from saltwing.session import default_settings, is_local, clone_session
from saltwing.sources.files import HadoopFileSystem

log = logging.getLogger(__name__)

# Concurrent partition writers per task before Spark falls back to sorting. Each open file buffers a row group.
MAX_OPEN_FILES = 16
OPEN_FILE_BYTES = 4 << 20


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="saltwing-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    scratch_dir = f"{get_shared_dir(spark)}/saltwing/{prefix}-{uuid4().hex}"
    log.info("writing to %s", scratch_dir)
    return scratch_dir


def checkpoint_to_shared_dir(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def saved_by(frame: DataFrame, *columns: str) -> Iterator[DataFrame]:
    """Yield a temporary Parquet copy of a DataFrame, partitioned by `columns` to enable partition pruning.

    Each task reads back one file, so it never gets more rows than if the same filter were applied to the original.
    """
    spark = frame.sparkSession
    one_file_per_task = {
        "spark.sql.files.openCostInBytes": spark.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
    }
    reader = clone_session(spark, one_file_per_task).read.schema(frame.schema)
    with HadoopFileSystem(spark).temporary_folder(
        f"{get_shared_dir(spark)}/saltwing"
    ) as temp_dir:
        with default_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
        ):
            frame.write.partitionBy(*columns).option(
                "parquet.block.size", OPEN_FILE_BYTES
            ).parquet(f"{temp_dir}/rows")
        yield reader.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False
        ).parquet(f"{temp_dir}/rows")


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a `with` block. Lost partitions are recomputed from its lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
