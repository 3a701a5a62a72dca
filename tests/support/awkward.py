"""Generate a small dataset in which nearly every row is an edge case.

All data is synthetic, including the corrupt lines and payloads. Values are sampled from small pools to produce
duplicate keys, version ties and timestamps that fall exactly on boundaries.
"""

from __future__ import annotations

import base64
import math
import random
from datetime import timedelta

from saltwing.schema import EVENT_QUALIFIERS
from tests.support.build import (
    START_MS,
    make_event_line,
    instant,
    packed,
    encode_payload,
    make_series_line,
    week,
)
from tests.support.plain import MAX_LONG, row_key, salt

AIRCRAFT = [
    ("RW7", "QK-312"),
    ("RW7", "qk-312"),
    ("RW7", ""),
    ("KT20", "QÖ-🚁"),
    ("KT2", "0QÖ-🚁"),
    ("RW7", "QK-31"),
]
START_TIMES_MS = [START_MS - 1, START_MS, START_MS + 100 * 86_400_000, 0]
OPERATIONS = [(*aircraft, start) for aircraft in AIRCRAFT for start in START_TIMES_MS]

# Multiples of 30 seconds and their +/-1 ms neighbours, around zero and on both sides of a time block boundary.
OFFSETS = [
    base + 30_000 * step + delta
    for base in (0, 990_000)
    for step in range(-2, 6)
    for delta in (-1, 0, 1)
]
EXTREME_OFFSETS = [-(2**31), 2**31 - 1, 5_000_000]

NUMBERS = ["0", "1", "2", "10", "007", " 42", "3600 ", "3601", "+5", "-1", "2147483647"]
NUMBERS += ["2147483648", "1.5", "", "x", "٣"]
FLAGS = ["true", "TRUE", " t ", "Yes", "y", "1", "false", "F", "no", "0", "", "on", "2"]
NOTES = [
    "",
    "code=4D58;ch=4;chip detector",
    "code=zz;ch=1;CHIP-Detector chips",
    "detector then chip",
    "chipédetector chip",
    "microchip detector",
    "CHİP detector",
    'a|b "quoted" 温度 ' * 300 + "chip, detector",
]
DATES = [
    "March 5, 2025",
    "MAY 05,2025",
    "Mar 5, 2025",
    "March 005, 2025",
    "February 29, 2025",
    "february 29, 2024",
    "2025-03-09",
    "1582-10-10",
    "2025-3-5",
    " 2025-03-05",
    "2025-03-05\n",
    "2025-03-09T02:30:22.007Z",
    "2025-03-05T24:00:00.000Z",
    "2025-03-05T09:13:22.1Z",
    "2025-03-05t09:13:22.000z",
    "",
]
EDGE_CASE_TIMESTAMPS = [
    "2025-03-01T00:00:00.000Z",
    "2025-3-1T2:0:0.0+02",
    "2025-02-28T18:30:00.000999999-05:30",
    "2025-03-01T18:00:00.000+1800",
    "2025-03-01T18:01:00.000+18:01",
    "2025-03-01T01:00:00.000+0060",
    "1969-12-31T23:59:59.9999Z",
    "1970-01-01T00:30:00.000+01",
    "2025-02-30T00:00:00.000Z",
    "2025-03-01T24:00:00.000Z",
    "2025-03-01T00:00:60.000Z",
    "2025-03-01 00:00:00.000Z",
    "2025-03-01T00:00:00Z",
    "2025-03-01T00:00:00.000",
    "2025-03-01T00:00:00.000Z\n",
    "OPTIME",
    "optime",
    "",
]
READINGS = [
    0.0,
    -0.0,
    50.5,
    100.0,
    100.5,
    101.0,
    101.0,
    120.0,
    120.0,
    -7.25,
    math.nan,
    math.inf,
    -math.inf,
]
MALFORMED_KEYS = [
    b"",
    b"\x00",
    b"\x01",
    b"\x00\x3c",
    b"\x00\x50",
    b"\t312",
    b"\xff\xff",
    b"\xff\xff\xff",
    b"\x00\x3d\xff312|175|0",
    b"\x00\x3d|175|0\n",
    b"\x00\x05RW7|A|123|7|0",
    b"\x00\x05RW7|A|9999999999999999999|7|0",
    f"\x00\x05RW7|A|{MAX_LONG - 253402300800000}|7|0".encode(),
    row_key("RW7", "QK-312", START_MS, "a|b", 0),
    row_key("RW7", "QK-312", START_MS, "7", "+5"),
    row_key("RW7", "QK-312", START_MS, "7", "1" * 16),
    row_key("RW7", "QK-312", START_MS, "?", 5).replace(b"?", b"\xff"),
]
# Pairs of aircraft that share a logical key. The first pair has different salts; the second has the same salt.
AMBIGUOUS_KEY_LINES = [
    ("/in/bars.tsv", fleet, week(0), make_event_line(sn=sn))
    for fleet, sn in [("A|B", "C"), ("A", "B|C"), ("A|", "C"), ("A", "|C")]
]
CELL_NAMES = [
    ("f", qualifier) for qualifier in [*EVENT_QUALIFIERS.values(), "dated", "received"]
]
UNKNOWN_CELL_NAMES = [
    ("f", "ld"),
    ("F", "LD"),
    ("m", "X"),
    ("", ""),
    ("a:b", "c"),
    ("a", "b:c"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    event_keys = [
        _key(rng, ["7", "70", "8", ""], rng.choice(OFFSETS)) for _ in range(420)
    ] + MALFORMED_KEYS
    event_keys += [
        row_key(*OPERATIONS[0], "7", offset)
        for offset in ("-0", "007", 10**15 - 1, -(10**14))
    ]
    legacy_keys = [_random_text_key(rng, key) for key in rng.choices(event_keys, k=260)]
    legacy_keys += [b"04", b"05", b"06312", b"08"]
    return {
        "event_lines": _with_duplicates(
            rng, _lines(rng, [_random_event_line(rng) for _ in range(1200)])
        )
        + AMBIGUOUS_KEY_LINES,
        "param_lines": _with_duplicates(
            rng, _lines(rng, [_random_series_line(rng) for _ in range(500)])
        ),
        "event_store": _with_duplicates(rng, _generate_cells(rng, event_keys)),
        "legacy_store": _with_duplicates(rng, _generate_cells(rng, legacy_keys)),
        "param_store": _with_duplicates(rng, _generate_series_rows(rng)),
        "event_changes": _with_duplicates(
            rng, _generate_changes(rng, [*event_keys[-90:], b"new", b"newer"])
        ),
        "key_requests": _generate_key_requests(rng, event_keys),
        "aircraft_requests": _generate_aircraft_requests(rng),
        "table_specs": [
            (5, "a:b", "f", 3, 4, None),
            (1, "a:b", None, 2, 2, 5),
            (9, "a:b", "g", 1, 1, 7),
            (2, "A:B", "f", 1, 1, 0),
            (3, "../no namespace/*ü%", "f", 7, 4681, None),
            (4, "a:wide", "f", 2**30, 2**30, None),
            (6, "", "f", 2, 5, None),
            (7, None, "f", -2, -5, None),
            (8, "a:b:c", "", 4, None, None),
            (10, ":", "f", 11, 1, None),
            (11, "RW7:event", "e", 3, 100, None),
            (12, "RW7:param", "p", 2, 1, None),
        ],
    }


def _random_operation(rng: random.Random) -> tuple[str, str, int]:
    """Return a random operation, skewed so that one operation gets about a third of all rows."""
    return OPERATIONS[1] if rng.random() < 1 / 3 else rng.choice(OPERATIONS)


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _key(rng: random.Random, ids: list[str], offset: int) -> bytes:
    return row_key(
        *_random_operation(rng), rng.choice(ids), offset, rng.choice([100] * 6 + [1000])
    )


def _random_text_key(rng: random.Random, key: bytes) -> bytes:
    return (
        rng.choice(
            [b"%03d|" % salt(key.hex()), b"040|", b"069|", b"999|", b"04x|", b"0701"]
        )
        + key[2:]
    )


def _random_cell_text(rng: random.Random, qualifier: str) -> str:
    pools = {
        **dict.fromkeys(["D", "X", "II"], NUMBERS),
        **dict.fromkeys(["PI", "HL"], FLAGS),
        **dict.fromkeys(["dated", "received"], DATES),
        **dict.fromkeys(["OT", "T"], EDGE_CASE_TIMESTAMPS),
        "SN": ["QK-312", "qk-312", ""],
        "EI": ["7", "70", ""],
        "LD": NOTES,
    }
    return rng.choice(
        pools.get(qualifier, ["WARNING", "CAUTION", "warning", "", "Ö", "z "])
    )


def _generate_cells(rng: random.Random, keys: list[bytes]) -> list[tuple]:
    cells = []
    for key in dict.fromkeys(keys):
        fill_rate = rng.choice([1, 1, 0.8, 0.1, 0])
        names = [name for name in CELL_NAMES if rng.random() < fill_rate] + rng.sample(
            UNKNOWN_CELL_NAMES, 2
        )
        for family, qualifier in names[: -2 if fill_rate == 0.8 else None]:
            versions = rng.sample(range(4), rng.choice([1, 1, 2, 3]))
            cells += [
                (
                    key,
                    family,
                    qualifier,
                    week(version),
                    _random_cell_text(rng, qualifier),
                )
                for version in versions
            ]
    return cells


def _lines(rng: random.Random, fleet_lines: list[tuple[str, str]]) -> list[tuple]:
    rows = [
        (f"/in/{fleet}/{rng.randrange(400)}.tsv", fleet, week(rng.randrange(3)), text)
        for fleet, text in fleet_lines
    ]
    # Add batches of one or two lines, so that some pass a strict load and others have no rows to publish.
    return rows + [
        (f"/in/é{n}", fleet, week(9 + n // 2), text)
        for n, (fleet, text) in enumerate(fleet_lines[:60])
    ]


def _maybe_corrupt_line(rng: random.Random, line: str) -> str:
    return rng.choice(
        [line] * 12
        + [line + "\t", line + "\textra\tmore", line.rpartition("\t")[0], ""]
    )


def _random_event_line(rng: random.Random) -> tuple[str, str]:
    fleet, sn, start = _random_operation(rng)
    overrides = {"sn": sn, "eid": rng.choice(["7", "7", "70", "", "a|b"])}
    for name in rng.sample(
        ["dur", "exceedance", "pilot", "haslds", "ldsdata", "eventname"],
        rng.randrange(3),
    ):
        overrides[name] = _random_cell_text(rng, EVENT_QUALIFIERS[name])
    overrides |= {
        name: rng.choice(EDGE_CASE_TIMESTAMPS)
        for name in ("optime", "ts")
        if rng.random() < 0.12
    }
    return fleet, _maybe_corrupt_line(
        rng, make_event_line(start, rng.choice(OFFSETS[:12]), **overrides)
    )


def _random_arrays(rng: random.Random, param_id: str) -> tuple[bytes, bytes, bytes]:
    start_index = rng.randrange(len(OFFSETS))
    offsets = rng.choices(
        OFFSETS[start_index : start_index + 14], k=rng.choice([0, 1, 3, 8, 12])
    )
    offsets = sorted(offsets) if rng.random() < 0.7 else offsets
    offsets += rng.sample(EXTREME_OFFSETS, rng.choice([0] * 12 + [1, 2]))
    count = max(len(offsets) + rng.choice([0, 0, 0, -2, 1]), 0)
    values = packed(rng.choices(READINGS, k=count), "f")
    values = (
        values
        if param_id == "1"
        else packed(rng.choices([0, 101, 120, -5, 2**24 + 1], k=count))
    )
    flags = bytes(
        rng.choices(
            [1, 1, 1, 255, 0], k=len(offsets) * rng.choice([2, 2, 2, 4, 1]) // 2
        )
    )
    trailing_bytes = [b""] * 8 + [b"\x01", b"\x01\x02\x03"]
    return (
        flags,
        packed(offsets) + rng.choice(trailing_bytes),
        values + rng.choice(trailing_bytes),
    )


def _random_payload(rng: random.Random, data: bytes) -> str:
    encoded = encode_payload(data)
    stream = base64.b64decode(encoded)
    edge_cases = [
        encode_payload(data, rng.randrange(len(stream))),
        encode_payload(data, -1),
        encoded.replace("+", "-").replace("/", "_").rstrip("="),
        f"{encoded[:3]} *é{encoded[3:]}=after",
        base64.b64encode(stream + b"trailing").decode(),
        base64.b64encode(stream[:-1] + bytes([stream[-1] ^ 1])).decode(),
        base64.b64encode(b"hello").decode(),
        "e",
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else encoded


def _random_series_line(rng: random.Random) -> tuple[str, str]:
    (fleet, sn, start), param_id = _random_operation(rng), rng.choice(
        ["1", "1", "1", "2", "", "01"]
    )
    overrides = dict(
        zip(
            ["flags", "offsets", "values"],
            (_random_payload(rng, data) for data in _random_arrays(rng, param_id)),
        )
    )
    overrides |= {
        "sn": sn,
        "id": rng.choice(["175", "175", "120", "a|b"]),
        "param_id": param_id,
    }
    overrides |= (
        {"optime": rng.choice(EDGE_CASE_TIMESTAMPS)} if rng.random() < 0.15 else {}
    )
    return fleet, _maybe_corrupt_line(rng, make_series_line([], [], start, **overrides))


def _generate_series_rows(rng: random.Random) -> list[tuple]:
    rows = {}
    for index in range(420):
        param_id = rng.choice(["1", "1", "1", "2", "01"])
        flags, offsets, values = _random_arrays(rng, param_id)
        first_offset = int.from_bytes(offsets[:4], "little", signed=True) + rng.choice(
            [0] * 9 + [1]
        )
        key = _key(rng, ["175", "175", "175", "120", "212", "1175"], first_offset)
        key = MALFORMED_KEYS[index] if index < len(MALFORMED_KEYS) else key
        rows[key, week(rng.randrange(3))] = (
            f"{index}.rdf",
            param_id,
            "analog",
            flags,
            offsets,
            values,
        )
    return [(*versioned_key, *cells) for versioned_key, cells in rows.items()]


def _generate_changes(rng: random.Random, keys: list[bytes]) -> list[tuple]:
    changes = []
    for seq in [*range(-50, 450), 455, 10**12]:
        kind = rng.choice(
            ["put"] * 8 + ["delete_cell"] * 4 + ["delete_row"] * 2 + ["PUT"]
        )
        family, qualifier = rng.choice(
            [*CELL_NAMES[6:12], ("m", "X"), (None, "X"), ("f", None), (None, None)]
        )
        text = _random_cell_text(rng, qualifier) if rng.random() < 0.9 else None
        changes.append(
            (
                seq,
                week(rng.randrange(-2, 9)),
                rng.choice(keys),
                kind,
                family,
                qualifier,
                text,
            )
        )
    return changes


def _generate_key_requests(rng: random.Random, keys: list[bytes]) -> list[tuple]:
    def random_bound() -> bytes | None:
        key = rng.choice(keys)
        prefix = key[: rng.randrange(40)]
        return rng.choice(
            [key, key, key, key + b"\x00", prefix, b"\xff", b"\x00\xff", b"", None]
        )

    kinds = ["get", "prefix", "range", "range", "GET"]
    return [
        (request_id, rng.choice(kinds), random_bound(), random_bound())
        for request_id in range(300)
    ]


def _generate_aircraft_requests(rng: random.Random) -> list[tuple]:
    boundary_times = [
        instant(start) + timedelta(microseconds=delta)
        for start in START_TIMES_MS
        for delta in (-1, 0, 1, 1000)
    ]
    times = [*boundary_times, None, None, None, None, instant(-86_400_000)]
    unknown_aircraft = [
        (None, "QK-312"),
        ("RW7", None),
        ("RW7", "nobody"),
        ("RW7|QK-312", str(MAX_LONG - START_MS)),
    ]
    aircraft = AIRCRAFT + unknown_aircraft
    return [
        (request_id, *rng.choice(aircraft), rng.choice(times), rng.choice(times))
        for request_id in range(90)
    ]
