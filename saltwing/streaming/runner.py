"""Start streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from saltwing.session import SHUFFLE_PARTITIONS, default_settings, is_local
from saltwing.sources.kinds import RowKind
from saltwing.sources.snapshots import WriteStep
from saltwing.sources.tables import Table

# Files can arrive arbitrarily late, so state is never evicted. RocksDB keeps it on disk instead of the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# The cluster may still be scaling up when a stream first starts, and state cannot be repartitioned later.
MIN_CLUSTER_PARTITIONS = 200


@dataclass(frozen=True)
class StreamConfig:
    """The checkpoint location (`progress`) and trigger interval of a streaming query.

    Without an `interval` such as '1 minute', the query processes all available files and stops. When restarted with
    the same checkpoint location, it resumes where it left off.
    """

    progress: str
    interval: str | None = None

    def each_batch(
        self, updates: DataFrame, write_batch: Callable[[DataFrame, WriteStep], object]
    ) -> StreamingQuery:
        """Call `write_batch` with the new or changed rows of each micro-batch.

        After a failure Spark retries the last batch with the same step, so tables that already committed it skip it.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            write_batch(batch, WriteStep(f"stream {query_id}", batch_id))

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = updates.writeStream.outputMode("update").option(
            "checkpointLocation", self.progress
        )
        spark = updates.sparkSession
        # A query keeps the settings that it was started with.
        with default_settings(
            spark,
            {
                **STATE_SETTINGS,
                SHUFFLE_PARTITIONS: str(get_state_partition_count(spark)),
            },
        ):
            return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def into_table(
        self, updates: DataFrame, table: Table, kind: RowKind
    ) -> StreamingQuery:
        """Upsert the changed rows of a stateful stream."""
        table.ensure(kind=kind)

        def write_batch(batch: DataFrame, step: WriteStep) -> None:
            if table.newest().includes(step):
                # Spark commits a batch's state only when its rows are consumed, so a retried batch must be read too.
                batch.write.format("noop").mode("append").save()
            else:
                table.upsert(batch, kind, step)

        return self.each_batch(updates, write_batch)


def get_state_partition_count(spark: SparkSession) -> int:
    """Return the default number of state partitions: one per core, at least `MIN_CLUSTER_PARTITIONS` on a cluster."""
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, MIN_CLUSTER_PARTITIONS)
