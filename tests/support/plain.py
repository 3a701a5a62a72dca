"""Unoptimized pure-Python reference implementation of the line, key and series logic, used to verify the Spark jobs."""

from __future__ import annotations

import base64
import math
import re
import struct
import zlib
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import date
from types import SimpleNamespace

import pyarrow.parquet as pq

MAX_LONG = 2**63 - 1


def read(dataset: str, name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{dataset}/{name}.parquet").to_pylist()
    ]


def group_by(items: Iterable, key: Callable[..., Hashable]) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def upper_hex(data: bytes) -> str:
    return data.hex().upper()


def string_hash(text: str) -> int:
    hash_code = 0
    for (code_unit,) in struct.iter_unpack(">H", text.encode("utf-16-be")):
        hash_code = (hash_code * 31 + code_unit) % 2**32
    return hash_code - 2**32 if hash_code >= 2**31 else hash_code


def salt(text: str, salts: int = 100) -> int:
    return abs(string_hash(text)) % salts


def row_key(
    fleet: str,
    sn: str,
    optime_ms: int,
    id_component: str,
    offset: int | str,
    salts: int = 100,
) -> bytes:
    logical_key = f"{fleet}|{sn}|{MAX_LONG - optime_ms}|{id_component}|{offset}"
    return salt(fleet + sn, salts).to_bytes(2, "big") + logical_key.encode()


def parse_row_key(key: bytes) -> tuple[str, str, int, str, int] | None:
    try:
        match = re.fullmatch(
            r"([^|]*)\|([^|]*)\|([0-9]{19})\|([^|]*)\|(-?[0-9]{1,15})", key[2:].decode()
        )
    except UnicodeDecodeError:
        return None
    if not match or not 0 <= MAX_LONG - int(match[3]) <= 253402300799999:
        return None
    return match[1], match[2], MAX_LONG - int(match[3]), match[4], int(match[5])


def parse_int(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
        else None
    )


def parse_timestamp_ms(text: str) -> int | None:
    pattern = r"(\d{4})-(\d\d?)-(\d\d?)T(\d\d?):(\d\d?):(\d\d?)\.(\d{1,9})(?:Z|([+-])(\d\d)(?::?(\d\d))?)"
    match = re.fullmatch(pattern, text, re.ASCII)
    if not match:
        return None
    year, month, day, hour, minute, second = map(int, match.groups()[:6])
    tz_minute = int(match[10] or 0)
    tz_offset_minutes = int(match[9] or 0) * 60 + tz_minute
    if hour > 23 or max(minute, second, tz_minute) > 59 or tz_offset_minutes > 18 * 60:
        return None
    try:
        days = (date(year, month, day) - date(1970, 1, 1)).days
    except ValueError:
        return None
    minutes = (
        days * 1440
        + hour * 60
        + minute
        + (tz_offset_minutes if match[8] == "-" else -tz_offset_minutes)
    )
    return (minutes * 60 + second) * 1000 + int(match[7].ljust(3, "0")[:3])


def unpack(text: str) -> SimpleNamespace | None:
    encoded = re.sub(
        "[^A-Za-z0-9+/]", "", text.split("=")[0].replace("-", "+").replace("_", "/")
    )
    compressed = base64.b64decode(encoded + "A" * (-len(encoded) % 4))[
        : len(encoded) * 6 // 8
    ]
    decompressor = zlib.decompressobj()
    try:
        data = decompressor.decompress(compressed)
    except zlib.error:
        return None
    return SimpleNamespace(
        data=data,
        packed_bytes=len(compressed),
        cut_short=bool(compressed) and not decompressor.eof,
    )


def classify_lines(dataset: str, kind: str) -> list[SimpleNamespace]:
    """Return the 'event' or 'param' lines with `fields` and `verdict` set, plus `key` and `operation` if accepted."""
    lines = read(dataset, f"{kind}_lines")
    for line in lines:
        line.kind, line.fields, line.key, line.payload = (
            kind,
            line.line.split("\t"),
            None,
            None,
        )
        line.verdict = _classify_line(line)
    return lines


def _classify_line(line: SimpleNamespace) -> str:
    fields = line.fields
    if len(fields) < (14 if line.kind == "event" else 9):
        return "short_line"
    if fields[2] == "OPTIME":
        return "header"
    if line.kind == "param":
        line.payloads = dict(
            zip(["flags", "offsets", "values"], map(unpack, fields[6:9]))
        )
        line.payload = next(
            (name for name, payload in line.payloads.items() if payload is None), None
        )
        if line.payload:
            return "corrupt_payload"
        if 1 <= len(line.payloads["offsets"].data) <= 3:
            return "stub_offsets"
    start_ms = parse_timestamp_ms(fields[2])
    if start_ms is None:
        return "bad_optime"
    if start_ms < 0:
        return "before_1970"
    if line.kind == "param":
        offset = int.from_bytes(
            line.payloads["offsets"].data[:4], "little", signed=True
        )
    elif parse_timestamp_ms(fields[5]) is None:
        return "bad_ts"
    else:
        offset = parse_timestamp_ms(fields[5]) - start_ms
    line.operation = (line.fleet, fields[1], start_ms)
    line.key = row_key(*line.operation, fields[3], offset)
    return "accepted"


def accepted_lines(dataset: str, kind: str) -> list[SimpleNamespace]:
    return [line for line in classify_lines(dataset, kind) if line.key]


def winner(lines: Iterable[SimpleNamespace]) -> SimpleNamespace:
    return max(lines, key=lambda line: (line.loaded_at, line.line.encode()))


def deduplicated_lines(dataset: str, kind: str) -> list[SimpleNamespace]:
    return [
        winner(lines)
        for lines in group_by(
            accepted_lines(dataset, kind), lambda line: line.key
        ).values()
    ]


def loaded_series_rows(dataset: str) -> list[SimpleNamespace]:
    """Return the deduplicated series lines converted to the stored row schema."""
    return [
        SimpleNamespace(
            row_key=line.key,
            written_at=line.loaded_at,
            rdf=line.fields[0],
            param_id=line.fields[4],
            param_type=line.fields[5],
            flag_bytes=line.payloads["flags"].data,
            offset_bytes=line.payloads["offsets"].data,
            value_bytes=line.payloads["values"].data,
        )
        for line in deduplicated_lines(dataset, "param")
    ]


def stored_series_rows(dataset: str) -> list[SimpleNamespace]:
    versions_by_key = group_by(read(dataset, "param_store"), lambda row: row.row_key)
    return [
        max(rows, key=lambda row: row.written_at) for rows in versions_by_key.values()
    ]


def get_current_cell_texts(dataset: str, qualifier: str) -> dict[bytes, str]:
    """Return the latest value of `qualifier` in column family f for each event row key that has one."""
    cells = [
        cell
        for cell in read(dataset, "event_store")
        if (cell.family, cell.qualifier) == ("f", qualifier)
    ]
    return {
        cell.row_key: cell.cell_value
        for cell in sorted(cells, key=lambda cell: cell.written_at)
    }


def decode_points(row: SimpleNamespace) -> list[tuple[int, float | None, int | None]]:
    """Decode a series row into (offset, reading, flag) tuples in stored order."""

    def unpack_numbers(format_char: str, data: bytes) -> tuple:
        return struct.unpack_from(f"<{len(data) // 4}{format_char}", data)

    readings = dict(
        enumerate(
            map(
                float,
                unpack_numbers("f" if row.param_id == "1" else "i", row.value_bytes),
            )
        )
    )
    flags = dict(enumerate(row.flag_bytes))
    return [
        (offset, readings.get(i), flags.get(i))
        for i, offset in enumerate(unpack_numbers("i", row.offset_bytes))
    ]


def good_points(dataset: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(
            operation=key_components[:3],
            id=key_components[3],
            offset=offset,
            reading=reading,
        )
        for row in stored_series_rows(dataset)
        if (key_components := parse_row_key(row.row_key))
        for offset, reading, flag in decode_points(row)
        if flag and reading is not None and math.isfinite(reading)
    ]
