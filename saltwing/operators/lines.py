"""Parse and validate raw export lines and convert them to keyed rows.

Validation assigns each line a `verdict`: 'accepted', 'header', or a rejection reason. Accepted lines also get
a `row_key`. Lines are split on tabs with no quote handling, and extra trailing fields are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import with_columns_computed_once
from saltwing.functions.keys import logical_key, reverse_timestamp, with_row_key
from saltwing.functions.packed import inflate
from saltwing.functions.text import time_ms
from saltwing.layout import STANDARD_LAYOUT
from saltwing.schema import (
    EVENT_FIELDS,
    HEADER_MARKER,
    PAYLOAD_COLUMNS,
    SERIES_FIELDS,
    SERIES_QUALIFIERS,
)
from saltwing.sources.key_ranges import repartition_by_key_range
from saltwing.sources.kinds import EVENT_ROWS, SERIES_ROWS, RowKind

ACCEPTED = "accepted"
HEADER = "header"
CORRUPT = "corrupt_payload"

# Columns that identify a load.
LOAD_KEYS = ["fleet", "loaded_at"]


def has_verdict(verdict: str) -> Column:
    return F.col("verdict") == verdict


def is_rejected() -> Column:
    return ~F.col("verdict").isin(ACCEPTED, HEADER)


def accepted(judged: DataFrame) -> DataFrame:
    """Return accepted lines, with `row_key` marked non-nullable so joins do not recompute it for a null check."""
    return judged.where(has_verdict(ACCEPTED)).withColumn(
        "row_key", F.coalesce("row_key", F.lit(b""))
    )


def judge_event_lines(
    lines: DataFrame, salts: int = STANDARD_LAYOUT.salts
) -> DataFrame:
    """Validate event lines, adding the 14 fields, `optime_ms`, `ts_ms`, `verdict`, `logical_key` and `row_key`."""
    parts = _split_line(EVENT_FIELDS)
    time_cols = {
        f"{name}_ms": time_ms(F.get(parts, EVENT_FIELDS.index(name)))
        for name in ("optime", "ts")
    }
    parsed = with_columns_computed_once(lines, parts=parts, **time_cols).selectExpr(
        "*", *_alias_parts(EVENT_FIELDS)
    )
    ts_error = F.when(F.col("ts_ms").isNull(), "bad_ts")
    verdict = F.coalesce(
        _check_line_structure(EVENT_FIELDS),
        _check_start_time(),
        ts_error,
        F.lit(ACCEPTED),
    )
    validated = parsed.withColumns(
        {"verdict": verdict, "payload": F.lit(None).cast("string")}
    )
    return _with_row_keys(
        validated, F.col("eid"), F.col("ts_ms") - F.col("optime_ms"), salts
    )


def judge_series_lines(
    lines: DataFrame, salts: int = STANDARD_LAYOUT.salts
) -> DataFrame:
    """Validate series lines, adding the 9 fields, `optime_ms`, `verdict`, `logical_key` and `row_key`.

    `flags`, `offsets` and `values` hold the result of `inflate`, and `payload` names the first corrupt one.
    """
    split_lines = lines.withColumn("parts", _split_line(SERIES_FIELDS))
    fields = {name: F.get("parts", index) for index, name in enumerate(SERIES_FIELDS)}
    payloads = {name: inflate(fields[name]) for name in PAYLOAD_COLUMNS}
    parsed = with_columns_computed_once(
        split_lines,
        fields=F.col("parts"),
        optime_ms=time_ms(fields["optime"]),
        **payloads,
    )
    parsed = parsed.drop("parts").withColumnRenamed("fields", "parts")
    parsed = parsed.selectExpr(
        "*", *_alias_parts(SERIES_FIELDS[: -len(PAYLOAD_COLUMNS)])
    )
    first_corrupt = F.coalesce(
        *(F.when(F.col(name)["data"].isNull(), name) for name in PAYLOAD_COLUMNS)
    )
    payload_error = F.when(first_corrupt.isNotNull(), CORRUPT).when(
        F.length("offsets.data").between(1, 3), "stub_offsets"
    )
    verdict = F.coalesce(
        _check_line_structure(SERIES_FIELDS),
        payload_error,
        _check_start_time(),
        F.lit(ACCEPTED),
    )
    validated = parsed.withColumn("verdict", verdict).withColumn(
        "payload", F.when(has_verdict(CORRUPT), first_corrupt)
    )
    return _with_row_keys(
        validated, F.col("id"), _first_int32(F.col("offsets.data")), salts
    )


def event_rows(judged: DataFrame, ranged: bool = False, unfolded: int = 0) -> DataFrame:
    """Deduplicate by key, preferring the latest load, then the greatest line. `lines` counts the key's accepted lines.

    With `ranged`, the result is range-partitioned by key for writing. If the rows will be written as cells,
    `unfolded` is an upper bound on the cell count.
    """
    latest = F.max(F.struct("loaded_at", "line", "fleet", "optime_ms", "ts_ms"))
    deduped = (
        accepted(judged)
        .groupBy("row_key")
        .agg(latest.alias("winner"), F.count("*").alias("lines"))
    )
    deduped = (
        repartition_by_key_range(deduped, "row_key", unfolded=unfolded)
        if ranged
        else deduped
    )
    # Shuffle the raw line and split it again, which is cheaper than shuffling its parsed fields too.
    return with_event_fields(deduped.select("row_key", "winner.*", "lines"))


def with_event_fields(rows: DataFrame) -> DataFrame:
    """Replace an accepted event `line` with its 14 fields and a `surplus` column for any extra fields."""
    split_lines = rows.withColumn("parts", _split_line(EVENT_FIELDS))
    return split_lines.selectExpr("*", *_alias_parts([*EVENT_FIELDS, "surplus"])).drop(
        "parts", "line"
    )


def series_rows(
    judged: DataFrame, ranged: bool = False, unfolded: int = 0
) -> DataFrame:
    """Deduplicate like `event_rows`, keeping `line`, its decompressed payloads and its load time as `written_at`."""
    unpacked = accepted(judged).withColumns(
        {column: F.col(name)["data"] for name, column in PAYLOAD_COLUMNS.items()}
    )
    latest = F.max(
        F.struct(
            F.col("loaded_at").alias("written_at"),
            "line",
            "optime_ms",
            *SERIES_QUALIFIERS,
        )
    )
    deduped = (
        unpacked.groupBy("row_key")
        .agg(latest.alias("winner"))
        .select("row_key", "winner.*")
    )
    return (
        repartition_by_key_range(deduped, "row_key", unfolded=unfolded)
        if ranged
        else deduped
    )


def get_rejected_lines(judged: DataFrame) -> DataFrame:
    """Return distinct rejected lines per file and load, with the `reason`, corrupt `payload` and number of `copies`."""
    rejects = judged.where(is_rejected()).withColumnRenamed("verdict", "reason")
    return rejects.groupBy("file_path", *LOAD_KEYS, "line", "reason", "payload").agg(
        F.count("*").alias("copies")
    )


@dataclass(frozen=True)
class LineFormat:
    """Parsing and load configuration for an export file format (event or series)."""

    name: str
    judge: Callable[..., DataFrame]
    rows: Callable[..., DataFrame]
    kind: RowKind
    # Column that only needs to be stored when a load can span multiple batches.
    bookkeeping: str
    # Whether validation is expensive enough to justify caching its result for reuse.
    costly: bool
    # Columns that `rows` needs from a validated line, in addition to the raw line, verdict and key.
    parsed: tuple[str, ...]


EVENT_LINES = LineFormat(
    "event",
    judge_event_lines,
    event_rows,
    EVENT_ROWS,
    bookkeeping="lines",
    costly=False,
    parsed=("optime_ms", "ts_ms"),
)
SERIES_LINES = LineFormat(
    "param",
    judge_series_lines,
    series_rows,
    SERIES_ROWS,
    bookkeeping="line",
    costly=True,
    parsed=("optime_ms", "rdf", "param_id", "param_type", *PAYLOAD_COLUMNS),
)


def _split_line(fields: Sequence[str]) -> Column:
    return F.split("line", "\t", len(fields) + 1)


def _alias_parts(names: Sequence[str]) -> list[str]:
    return [f"get(parts, {index}) AS {name}" for index, name in enumerate(names)]


def _check_line_structure(fields: Sequence[str]) -> Column:
    return F.when(F.size("parts") < len(fields), "short_line").when(
        F.col("optime") == HEADER_MARKER, HEADER
    )


def _check_start_time() -> Column:
    return F.when(F.col("optime_ms").isNull(), "bad_optime").when(
        F.col("optime_ms") < 0, "before_1970"
    )


def _first_int32(data: Column) -> Column:
    """Decode the first little-endian signed 32-bit integer of a binary column, or return 0 if it is empty."""
    big_endian = F.concat(
        *(F.substring(data, position, 1) for position in (4, 3, 2, 1))
    )
    unsigned = F.conv(F.lpad(F.hex(big_endian), 8, "0"), 16, 10).cast("long")
    return F.shiftright(F.shiftleft(unsigned, 32), 32)


def _with_row_keys(
    judged: DataFrame, id_col: Column, offset: Column, salts: int
) -> DataFrame:
    unsalted_key = F.when(
        has_verdict(ACCEPTED),
        logical_key(reverse_timestamp(F.col("optime_ms")), id_col, offset),
    )
    return with_row_key(
        judged.drop("parts").withColumn("logical_key", unsalted_key), salts
    )
