"""Jobs that report on stored events, alone or joined with the sensor series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saltwing.operators import event_context, events
from saltwing.operators.diagnostics import decode_diagnostics
from saltwing.operators.series import extract_chunks
from saltwing.operators.series_stats import find_limit_episodes
from saltwing.schema import MINUTE_MS, TORQUE, TORQUE_LIMIT
from saltwing.sources.exports import read_export


def newest_operations(
    spark: SparkSession, dataset: str, num_operations: int = 3
) -> DataFrame:
    """Return each aircraft's latest operations, with their event counts and event time ranges."""
    return events.get_latest_operations(_read_cells(spark, dataset), num_operations)


def exceedance_rates(spark: SparkSession, dataset: str) -> DataFrame:
    """Rank aircraft by exceedances per operation within each fleet and month.

    Rank 1 is the highest rate. `pilot_initiated` and `seconds` cover exceedances only.
    """
    return events.exceedance_rates(_read_cells(spark, dataset))


def event_bursts(
    spark: SparkSession, dataset: str, max_gap_ms: int = 30_000
) -> DataFrame:
    """Sessionise events at most `max_gap_ms` apart into bursts, since one fault can trigger many alerts.

    `first_eid` is the likely root cause. Isolated events are excluded.
    """
    return events.event_bursts(_read_cells(spark, dataset), max_gap_ms)


def exceedance_precursors(
    spark: SparkSession, dataset: str, lookback_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute how often each exceedance type follows each event type within `lookback_ms`, to find early warnings."""
    return events.compute_precursor_rates(_read_cells(spark, dataset), lookback_ms)


def lds_payload_decode(spark: SparkSession, dataset: str) -> DataFrame:
    """Parse the fault code, channel and free-text note from each event's diagnostic text."""
    return decode_diagnostics(_read_cells(spark, dataset))


def operation_summary(spark: SparkSession, dataset: str) -> DataFrame:
    """Count events, signals and points per operation, and flag operations missing either event or series files."""
    return event_context.summarise_operations(
        _read_cells(spark, dataset), _read_chunks(spark, dataset)
    )


def event_series_window(
    spark: SparkSession, dataset: str, half_window_ms: int = 30_000
) -> DataFrame:
    """Compute every signal's range within `half_window_ms` of each event, and its mean before and after the event.

    Events with no good point in the window are excluded.
    """
    return event_context.summarise_signals_around_events(
        _read_cells(spark, dataset), _read_chunks(spark, dataset), half_window_ms
    )


def exceedance_signal_snapshot(spark: SparkSession, dataset: str) -> DataFrame:
    """Return every signal's last good reading and its age as of each exceedance.

    Both are null if the signal had no good reading yet.
    """
    return event_context.get_signals_at_exceedances(
        _read_cells(spark, dataset), _read_chunks(spark, dataset)
    )


def unreported_limit_episodes(spark: SparkSession, dataset: str) -> DataFrame:
    """Find episodes where torque exceeded its limit but no exceedance was recorded, so no inspection was triggered."""
    episodes = find_limit_episodes(
        _read_chunks(spark, dataset, TORQUE), TORQUE_LIMIT
    ).drop("id")
    return event_context.filter_unreported_episodes(
        episodes, _read_cells(spark, dataset)
    )


def _read_cells(spark: SparkSession, dataset: str) -> DataFrame:
    return read_export(spark, dataset, "event_store")


def _read_chunks(spark: SparkSession, dataset: str, *signals: str) -> DataFrame:
    return extract_chunks(read_export(spark, dataset, "param_store"), signals)
