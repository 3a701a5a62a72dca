"""Schemas and field names for the records that the library reads and writes."""

DEFAULT_FAMILY = "f"

# Event line fields in input order, mapped to their column qualifiers.
EVENT_QUALIFIERS = {
    "rdf": "F",
    "sn": "SN",
    "optime": "OT",
    "eid": "EI",
    "eventname": "EN",
    "ts": "T",
    "dur": "D",
    "exceedance": "X",
    "pilot": "PI",
    "haslds": "HL",
    "eventtype": "ET",
    "eventfunc": "EF",
    "inseridx": "II",
    "ldsdata": "LD",
}
EVENT_FIELDS = tuple(EVENT_QUALIFIERS)

# Series line fields in input order. The last three are compressed payloads.
SERIES_FIELDS = (
    "rdf",
    "sn",
    "optime",
    "id",
    "param_id",
    "param_type",
    "flags",
    "offsets",
    "values",
)

# The column that holds each payload after decompression.
PAYLOAD_COLUMNS = {
    "flags": "flag_bytes",
    "offsets": "offset_bytes",
    "values": "value_bytes",
}

# Stored columns of a series row, mapped to their column qualifiers.
SERIES_QUALIFIERS = {
    "rdf": "F",
    "param_id": "R",
    "param_type": "Y",
    "flag_bytes": "D",
    "offset_bytes": "T",
    "value_bytes": "V",
}

# The value of the optime field that identifies a header line.
HEADER_MARKER = "OPTIME"

# Series with this parameter id hold float32 values; all others hold int32.
FLOAT_PARAM_ID = "1"

# Signal ids as they appear in series row keys.
TORQUE = "175"
TEMPERATURE = "120"
ROTOR_SPEED = "212"
VIBRATION = "408"

# Torque is expressed as a percentage of its continuous limit.
TORQUE_LIMIT = 100.0

# Key columns for an aircraft, an operation (flight or ground run), and a series (one signal of an operation).
AIRCRAFT_KEYS = ["fleet", "sn"]
OPERATION_KEYS = [*AIRCRAFT_KEYS, "optime_ms"]
SERIES_KEYS = [*OPERATION_KEYS, "id"]

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

LINE_SCHEMA = "file_path string, fleet string, loaded_at timestamp, line string"
CELL_SCHEMA = "row_key binary, family string, qualifier string, written_at timestamp, cell_value string"
SERIES_ROW_SCHEMA = (
    "row_key binary, written_at timestamp, rdf string, param_id string, param_type string, "
    "flag_bytes binary, offset_bytes binary, value_bytes binary"
)
CHANGE_SCHEMA = (
    "seq bigint, changed_at timestamp, row_key binary, change_kind string, "
    "family string, qualifier string, cell_value string"
)
KEY_REQUEST_SCHEMA = (
    "request_id bigint, request_kind string, start_key binary, stop_key binary"
)
AIRCRAFT_REQUEST_SCHEMA = (
    "request_id bigint, fleet string, sn string, from_time timestamp, to_time timestamp"
)
TABLE_SPEC_SCHEMA = "spec_id bigint, table_name string, family string, regions int, salts_per_region int, max_region_bytes bigint"
