"""Jobs that report on records rejected, overwritten or lost when loading the export files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.functions.columns import union_with_label
from saltwing.operators import load_reports
from saltwing.operators.file_groups import group_overlapping_files
from saltwing.operators.lines import (
    event_rows,
    judge_event_lines,
    judge_series_lines,
    get_rejected_lines,
)
from saltwing.operators.loading import build_quarantine_rows
from saltwing.sources.exports import read_export, read_lines
from saltwing.sources.kinds import REJECTED_LINES
from saltwing.sources.warehouse import Warehouse


def event_rejects(spark: SparkSession, dataset: str) -> DataFrame:
    """Quarantine invalid event lines with their rejection reason, so that they can be fixed at the source.

    A line is rejected only for a missing field or an invalid timestamp. Header lines are excluded.
    """
    field_count = F.size(F.split("line", "\t")).alias("fields")
    return _quarantine_rejects(_read_validated_events(spark, dataset)).select(
        "file_path", "line", "reason", field_count, "copies"
    )


def param_rejects(spark: SparkSession, dataset: str) -> DataFrame:
    """Quarantine invalid series lines with their rejection reason, so that they can be resent.

    For a corrupt line, `payload` names the first of its three arrays that fails to decompress.
    """
    return _quarantine_rejects(_read_validated_series(spark, dataset))


def reject_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Count rejected lines by file and reason, to show which senders and errors cause the most rejects."""
    return _union_event_and_series_reports(
        spark,
        dataset,
        lambda validated: load_reports.count_rejects_by_file(
            get_rejected_lines(validated)
        ),
    )


def load_file_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Reconcile each input file by counting its header, rejected and accepted lines and the keys they produce.

    A file's keys are counted even if a later file overwrites them.
    """
    return _union_event_and_series_reports(
        spark,
        dataset,
        lambda validated: load_reports.summarise_line_counts(validated, ["file_path"]),
    )


def delivery_delays(
    spark: SparkSession, dataset: str, late_after_days: float = 14
) -> DataFrame:
    """Report event delivery delays per aircraft, to find recorders that are downloaded late or repeatedly."""
    return load_reports.compute_delivery_delays(
        _read_validated_events(spark, dataset), late_after_days
    )


def event_key_conflicts(spark: SparkSession, dataset: str) -> DataFrame:
    """Report conflicting event lines with the same key, since a load silently keeps only one of them.

    `differing` lists the conflicting fields. `tied` flags a conflict within the latest load, where the sort order of
    the line text is the only tie-breaker.
    """
    return load_reports.find_key_conflicts(_read_validated_events(spark, dataset))


def param_key_collisions(spark: SparkSession, dataset: str) -> DataFrame:
    """Report series key collisions between different parameters, and how many lines a load loses to them.

    The key contains the signal and the first offset but not `param_id`, so this data loss is otherwise undetected.
    """
    return load_reports.find_parameter_collisions(
        _read_validated_series(spark, dataset)
    )


def param_truncation_report(spark: SparkSession, dataset: str) -> DataFrame:
    """Report accepted series lines that have a truncated payload, with the bytes received and recovered.

    These lines load normally, but with fewer points.
    """
    return load_reports.find_truncated_payloads(_read_validated_series(spark, dataset))


def event_load_preview(spark: SparkSession, dataset: str) -> DataFrame:
    """Dry-run a load and report how it would change existing rows.

    Only differences are listed: cells the load would 'add' or 'overwrite', and cells whose incoming value is 'stale'.
    """
    return load_reports.preview_load(
        event_rows(_read_validated_events(spark, dataset)),
        read_export(spark, dataset, "event_store"),
    )


def reload_file_groups(spark: SparkSession, dataset: str) -> DataFrame:
    """Group event files that must be rolled back or reloaded together because they share operations.

    Groups are connected components: if A shares an operation with B, and B shares another with C, all three form one
    group. Each group is identified by its lexicographically smallest path.
    """
    return group_overlapping_files(_read_validated_events(spark, dataset))


def _read_validated_events(spark: SparkSession, dataset: str) -> DataFrame:
    return judge_event_lines(read_lines(spark, dataset, "event_lines"))


def _read_validated_series(spark: SparkSession, dataset: str) -> DataFrame:
    return judge_series_lines(read_lines(spark, dataset, "param_lines"))


def _union_event_and_series_reports(
    spark: SparkSession, dataset: str, build_report: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_label(
        "kind",
        {
            "event": build_report(_read_validated_events(spark, dataset)),
            "param": build_report(_read_validated_series(spark, dataset)),
        },
    )


def _quarantine_rejects(validated: DataFrame) -> DataFrame:
    table = Warehouse.fresh(validated.sparkSession).table("quarantine").create()
    return load_reports.count_rejects_by_line(
        table.upsert(build_quarantine_rows(validated), REJECTED_LINES).read()
    )
