"""Builders for synthetic test lines, payloads and datasets."""

from __future__ import annotations

import base64
import struct
import zlib
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from saltwing.sources.exports import EXPORT_SCHEMAS
from tests.support.plain import row_key

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# 2025-03-01T00:00:00Z
START_MS = 1740787200000

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def instant(epoch_ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=epoch_ms)


def week(week_number: int) -> datetime:
    """Return the timestamp of the given weekly load."""
    return instant(START_MS) + timedelta(weeks=week_number)


def format_timestamp(epoch_ms: int) -> str:
    return (
        instant(epoch_ms).isoformat(timespec="milliseconds").replace("+00:00", "+0000")
    )


def make_event_line(
    start_ms: int = START_MS, offset: int = 1000, **overrides: str
) -> str:
    fields = {
        "rdf": "rec.rdf",
        "sn": "A1",
        "optime": format_timestamp(start_ms),
        "eid": "7",
        "eventname": "Oil pressure low",
        "ts": format_timestamp(start_ms + offset),
        "dur": "12",
        "exceedance": "0",
        "pilot": "false",
        "haslds": "true",
        "eventtype": "WARNING",
        "eventfunc": "ENGINE",
        "inseridx": "1",
        "ldsdata": "",
    }
    return "\t".join((fields | overrides).values())


def packed(numbers: Sequence[float], format_char: str = "i") -> bytes:
    return struct.pack(f"<{len(numbers)}{format_char}", *numbers)


def encode_payload(data: bytes, max_bytes: int | None = None) -> str:
    """Compress with zlib and Base64-encode, optionally truncating the compressed stream to `max_bytes`."""
    return base64.b64encode(zlib.compress(data)[:max_bytes]).decode()


def make_series_line(
    offsets_ms: Sequence[int],
    readings: Sequence[float],
    start_ms: int = START_MS,
    **overrides: str,
) -> str:
    fields = {
        "rdf": "rec.rdf",
        "sn": "A1",
        "optime": format_timestamp(start_ms),
        "id": "175",
        "param_id": "1",
        "param_type": "analog",
        "flags": encode_payload(b"\x01" * len(offsets_ms)),
        "offsets": encode_payload(packed(offsets_ms)),
        "values": encode_payload(packed(readings, "f")),
    }
    return "\t".join((fields | overrides).values())


def make_series_row(
    operation: tuple[str, str, int],
    signal_id: str,
    offsets_ms: Sequence[int],
    readings: Sequence[float],
) -> tuple:
    """Build a stored series row holding one chunk of valid float points."""
    key = row_key(*operation, signal_id, offsets_ms[0])
    return (
        key,
        week(0),
        "rec.rdf",
        "1",
        "analog",
        b"\x01" * len(offsets_ms),
        packed(offsets_ms),
        packed(readings, "f"),
    )


def write_export(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the export `name`."""
    columns = [column.split() for column in EXPORT_SCHEMAS[name].split(",")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_dataset(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all exports, using an empty table for any missing from `tables`."""
    for name in EXPORT_SCHEMAS:
        write_export(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)
