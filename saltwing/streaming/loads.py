"""Streaming ingestion of landing files, using the same rules as a bulk load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from saltwing.functions.columns import bucket_index
from saltwing.functions.keys import logical_key_prefix, logical_key, reverse_timestamp
from saltwing.operators.lines import EVENT_LINES, SERIES_LINES, accepted
from saltwing.operators.loading import validated_lines, load_validated_lines, load_lines
from saltwing.operators.series import merge_series, extract_chunks
from saltwing.schema import DAY_MS, SERIES_KEYS
from saltwing.sources.key_sets import KeyBloomFilter, build_range_predicate
from saltwing.sources.kinds import EVENT_ROWS, MERGED_SERIES, SERIES_ROWS
from saltwing.sources.snapshots import WriteStep
from saltwing.sources.tables import Table
from saltwing.sources.workspace import checkpoint_to_shared_dir
from saltwing.streaming.runner import StreamConfig


def follow_events(
    lines: DataFrame, table: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert event lines into a table. Rows carry their load time, so a late load cannot overwrite newer data."""
    table.ensure(kind=EVENT_ROWS)
    return config.each_batch(
        lines, lambda batch, step: load_lines(batch, EVENT_LINES, table, step=step)
    )


def follow_series(
    lines: DataFrame, chunk_table: Table, merged_table: Table, config: StreamConfig
) -> StreamingQuery:
    """Upsert series lines into the chunk table and re-merge each affected series."""
    chunk_table.ensure(kind=SERIES_ROWS)
    merged_table.ensure(kind=MERGED_SERIES)

    def write_batch(batch: DataFrame, step: WriteStep) -> None:
        with validated_lines(batch, SERIES_LINES, chunk_table) as validated:
            load_validated_lines(validated, SERIES_LINES, chunk_table, step=step)
            affected_series = checkpoint_to_shared_dir(
                accepted(validated).select(*SERIES_KEYS).distinct()
            )
        merged_table.upsert(
            merge_series(read_series_chunks(affected_series, chunk_table)),
            MERGED_SERIES,
            step,
        )

    return config.each_batch(lines, write_batch)


def read_series_chunks(series: DataFrame, table: Table) -> DataFrame:
    """Read all chunks of the checkpointed `series`, pruning other weeks and filtering out other series in the scan."""
    start = F.col("optime_ms")
    weekly_ranges = (
        series.groupBy(bucket_index(start, 7 * DAY_MS))
        .agg(F.min(start), F.max(start))
        .collect()
    )
    time_predicate = start.isNull() | build_range_predicate(
        "optime_ms", sorted(week[1:] for week in weekly_ranges)
    )
    prefix_filter = KeyBloomFilter(
        series.select(
            logical_key(reverse_timestamp(start), F.col("id")).alias("prefix")
        )
    )

    def filter_by_prefix(df: DataFrame) -> DataFrame:
        return prefix_filter.narrow(
            df.withColumn(
                "prefix", logical_key_prefix(F.col("row_key"), len(SERIES_KEYS))
            )
        ).drop("prefix")

    return extract_chunks(
        table.newest().where(time_predicate).sifted(filter_by_prefix).read()
    ).join(series, SERIES_KEYS, "left_semi")
