"""Batch and streaming readers for landing directories."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from saltwing.schema import CHANGE_SCHEMA, LINE_SCHEMA

# Process a backlog in micro-batches of about this size to limit the work lost on failure.
BATCH_BYTES = 256 << 30

# Spark silently skips files this much older than the newest one it has seen. Set high so late files are never skipped.
MAX_FILE_AGE = "365000d"


def read_text_lines(
    spark: SparkSession, landing_dir: str, fleet: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Recursively read text files as a single load for a fleet. `loaded_at` defaults to the current time."""
    text_df = spark.read.option("recursiveFileLookup", "true").text(landing_dir)
    return _to_line_schema(
        text_df, fleet, F.lit(loaded_at or datetime.now(timezone.utc))
    )


def stream_text_lines(spark: SparkSession, landing_dir: str, fleet: str) -> DataFrame:
    """Stream lines from a fleet's text files, using each file's modification time as its load time."""
    return _to_line_schema(
        _create_stream_reader(spark, "value string").text(landing_dir),
        fleet,
        F.col("_metadata.file_modification_time"),
    )


def stream_lines(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream lines from Parquet files that already include the file path, fleet and load time."""
    return stream_parquet(spark, landing_dir, LINE_SCHEMA)


def stream_changes(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the event table's change feed from Parquet files."""
    return stream_parquet(spark, landing_dir, CHANGE_SCHEMA)


def stream_parquet(
    spark: SparkSession, landing_dir: str, schema: str, glob_pattern: str = "*"
) -> DataFrame:
    """Recursively stream the Parquet files whose names match `glob_pattern`."""
    return _create_stream_reader(spark, schema).parquet(
        landing_dir, pathGlobFilter=glob_pattern
    )


def _create_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return reader.options(
        recursiveFileLookup="true",
        maxBytesPerTrigger=BATCH_BYTES,
        maxFileAge=MAX_FILE_AGE,
    )


def _to_line_schema(text_df: DataFrame, fleet: str, loaded_at: Column) -> DataFrame:
    return text_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.lit(fleet).alias("fleet"),
        loaded_at.alias("loaded_at"),
        F.make_valid_utf8("value").alias("line"),
    )
