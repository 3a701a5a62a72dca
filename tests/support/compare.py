"""Order-independent result assertions and query plan metrics."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.plans.registry import get_all_jobs
from saltwing.plans.statements import load_statement
from saltwing.sources.tables import Table

# Joins without a join key, and row-at-a-time Python UDFs.
_SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_write_task(segment_df: DataFrame) -> list[int]:
    """Count the rows written by each task. `segment_df` must be read directly from a single segment."""
    task_id = F.regexp_extract(F.input_file_name(), r"/part-(\d+)-", 1)
    return [
        count
        for _, count in segment_df.select(task_id.alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the number of shuffle records written."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", "shuffleRecordsWritten")


def count_shuffled_bytes(df: DataFrame) -> int:
    """Execute a DataFrame and return the number of shuffle bytes written, before compression."""
    return _sum_plan_metric(df, "ShuffleExchangeExec", "dataSize")


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Record the file scan row count of each DataFrame checkpointed, collected or staged in this context."""
    counts, df_class = [], type(spark.range(0))

    def track_scans(action):
        def wrapper(*args, **kwargs):
            df = next(arg for arg in args if isinstance(arg, DataFrame))
            counts.append(_sum_plan_metric(df, "FileSourceScanExec", "numOutputRows"))
            return action(*args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for cls, method_name in (
            (df_class, "checkpoint"),
            (df_class, "collect"),
            (Table, "stage"),
        ):
            patch.setattr(cls, method_name, track_scans(getattr(cls, method_name)))
        yield counts


def _sum_plan_metric(df: DataFrame, operator: str, metric: str) -> int:
    def sum_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value() if node_type == operator else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.toArrow()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual_df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and treating NaNs as equal."""
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (collect_rows(actual_df), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_equal(
            actual_row, expected_row
        ), f"{len(actual_rows)} rows, {len(expected_rows)} wanted:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"left over: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


def assert_job_matches_sql(spark: SparkSession, dataset: str, job_name: str) -> None:
    """Assert that a job's columns and rows match its SQL run in DuckDB, and that its plan has no slow operators."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for export_path in Path(dataset).glob("*.parquet"):
            connection.read_parquet(str(export_path)).create_view(export_path.stem)
        expected = connection.sql(load_statement(job_name))
        actual_df = get_all_jobs()[job_name](spark, dataset)
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
    plan = get_executed_plan(actual_df)
    assert not [operator for operator in _SLOW_OPERATORS if operator in plan]


def _normalize_value(value):
    if isinstance(value, (tuple, list)):
        return tuple(map(_normalize_value, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_equal(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return type(found) is type(wanted) and found == wanted
