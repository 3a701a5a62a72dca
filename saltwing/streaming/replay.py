"""Replay archived exports through a stream to backfill its tables."""

from __future__ import annotations

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saltwing.sources.exports import EXPORT_SCHEMAS, get_export_path
from saltwing.sources.landing import stream_parquet
from saltwing.sources.workspace import new_scratch_dir
from saltwing.streaming.runner import StreamConfig

# The first run processes half of an export's files, up to this limit.
MAX_INITIAL_FILES = 256

# Called with one streaming DataFrame per export, followed by the StreamConfig.
StreamStarter = Callable[..., StreamingQuery]


class Replay:
    """Streams the given exports of a dataset in place, in two runs that share a checkpoint.

    A stream cannot stop partway through a file and does not read partition columns from directory names. An export
    that is a single file, or is partitioned by a required column, is therefore first rewritten as unpartitioned files.
    """

    def __init__(self, spark: SparkSession, dataset: str, *exports: str) -> None:
        self._spark = spark
        self._scratch = new_scratch_dir(spark, "replay")
        self._folders = {
            name: self._in_several_files(name, get_export_path(dataset, name))
            for name in exports
        }

    def run(self, start: StreamStarter, resume: StreamStarter | None = None) -> None:
        """Process the initial files with `start`, then restart with `resume` (default: `start`) for the rest."""
        config = StreamConfig(f"{self._scratch}/progress")
        start(
            *(self._stream(name, self._first_files(name)) for name in self._folders),
            config,
        ).awaitTermination()
        (resume or start)(*map(self._stream, self._folders), config).awaitTermination()

    def _in_several_files(self, name: str, path: str) -> str:
        df = self._read(name, path)
        files = df.inputFiles()
        if len(files) > 1 and not any(
            f"/{column}=" in files[0] for column in df.columns
        ):
            return path
        df.repartition(2 * self._spark.sparkContext.defaultParallelism).write.parquet(
            f"{self._scratch}/{name}"
        )
        return f"{self._scratch}/{name}"

    def _first_files(self, name: str) -> str:
        """Return a glob matching the names of the files to process in the first run."""
        filenames = sorted(
            {
                unquote(uri.rpartition("/")[2])
                for uri in self._read(name, self._folders[name]).inputFiles()
            }
        )
        initial_files = filenames[: min(len(filenames) // 2, MAX_INITIAL_FILES)]
        return (
            "{"
            + ",".join(re.sub(r"[^\w.-]", "?", filename) for filename in initial_files)
            + "}"
        )

    def _read(self, name: str, path: str) -> DataFrame:
        return self._spark.read.schema(EXPORT_SCHEMAS[name]).parquet(path)

    def _stream(self, name: str, file_glob: str = "*") -> DataFrame:
        return stream_parquet(
            self._spark, self._folders[name], EXPORT_SCHEMAS[name], file_glob
        )
