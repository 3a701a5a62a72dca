"""Build and parse row keys.

A logical key is the string `fleet|sn|rev|id|offset`, where `rev` is the reverse timestamp of the operation's start,
so newer operations sort first. A row key prepends a two-byte salt derived from the aircraft, which distributes
aircraft across regions while keeping each aircraft's rows contiguous. Legacy text keys use a three-digit salt and
a pipe delimiter instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import with_columns_computed_once
from saltwing.functions.text import matches_fully

# Reverse timestamps subtract the start time from Long.MAX_VALUE.
REVERSE_TIMESTAMP_BASE = 9223372036854775807

# The last millisecond of the year 9999.
MAX_START_MS = 253402300799999

TEXT_SALT_DIGITS = 3
LOGICAL_KEY_PATTERN = r"[^|]*\|[^|]*\|\d{19}\|[^|]*\|-?\d{1,15}"


def string_hash(text: Column) -> Column:
    """Compute Java's `String.hashCode`: a base-31 polynomial hash over UTF-16 code units with 32-bit overflow."""

    def update_hash(acc: Column, code_point: Column) -> Column:
        high_surrogate = F.shiftright(code_point, 10) + 0xD7C0
        low_surrogate = code_point.bitwiseAND(0x3FF) + 0xDC00
        updated = F.when(code_point < 0x10000, acc * 31 + code_point).otherwise(
            (acc * 31 + high_surrogate) * 31 + low_surrogate
        )
        return updated.bitwiseAND(0xFFFFFFFF)

    def sign_extend(acc: Column) -> Column:
        return F.shiftright(F.shiftleft(acc, 32), 32)

    return F.aggregate(
        F.transform(F.split(text, ""), F.ascii),
        F.lit(0).cast("long"),
        update_hash,
        sign_extend,
    )


def salt_from_hash(hash_code: Column, salts: int | Column) -> Column:
    """Map a `string_hash` value to a salt from 0 to `salts` - 1."""
    return (F.abs(hash_code) % salts).cast("int")


def aircraft_salt(salts: int) -> Column:
    """Compute an aircraft's salt from the `fleet` and `sn` columns."""
    return salt_from_hash(string_hash(F.concat("fleet", "sn")), salts)


def salt_bytes(salt: Column) -> Column:
    """Encode a salt as two big-endian bytes."""
    return F.unhex(F.lpad(F.hex(salt), 4, "0"))


def decode_uint_prefix(key: Column, width: int) -> Column:
    """Decode a key's first `width` bytes as an unsigned big-endian integer, or return null if the key is too short."""
    return F.when(
        F.length(key) >= width,
        F.conv(F.hex(F.substring(key, 1, width)), 16, 10).cast("int"),
    )


def reverse_timestamp(value: Column) -> Column:
    """Convert epoch milliseconds to a reverse timestamp (`rev`) or vice versa. Times before 1970 yield null."""
    return F.try_subtract(F.lit(REVERSE_TIMESTAMP_BASE), value)


def logical_key(*fields: Column) -> Column:
    """Concatenate `fleet`, `sn` and `fields` with pipe delimiters. Passing fewer than three fields gives a prefix."""
    return F.concat_ws("|", "fleet", "sn", *(field.cast("string") for field in fields))


def build_row_key(salt: Column, unsalted_key: Column) -> Column:
    """Build a binary row key from a salt and a logical key."""
    return F.concat(salt_bytes(salt), unsalted_key.cast("binary"))


def text_key(
    salt: Column, unsalted_key: Column, digits: int = TEXT_SALT_DIGITS
) -> Column:
    """Build a text key from a salt and a logical key. The salt is zero-padded to `digits` and never truncated."""
    return F.format_string(f"%0{digits}d|%s", salt, unsalted_key)


def pad_width(salts: Column) -> Column:
    """Return the number of decimal digits in the largest salt, `salts` - 1."""
    return F.length((salts - 1).cast("string"))


def strip_salt(key: Column, salt_width: int = 2) -> Column:
    """Remove the salt prefix from a key."""
    return F.substr(key, F.lit(salt_width + 1))


def logical_key_prefix(key: Column, num_fields: int) -> Column:
    """Return the first `num_fields` fields of a row key in `logical_key` format, without validating the key."""
    return F.substring_index(strip_salt(key).cast("string"), "|", num_fields)


def readable_key(key: Column) -> Column:
    r"""Format a key for display, escaping a non-printable salt as \xNN\xNN."""
    salt = F.substring(key, 1, 2)
    decoded = F.decode(salt, "ISO-8859-1")
    escaped = F.regexp_replace(F.hex(salt), "..", r"\\x$0")
    display_salt = F.when(matches_fully(decoded, "[ -~]*"), decoded).otherwise(escaped)
    return F.concat(display_salt, F.make_valid_utf8(strip_salt(key).cast("string")))


def prefix_end(prefix: Column) -> Column:
    """Return the exclusive stop key for a prefix scan, or null if there is none (empty or all-0xFF prefix)."""
    trimmed_hex = F.regexp_replace(F.hex(prefix), r"(?:FF)++\z", "")
    incremented_byte = F.conv(F.right(trimmed_hex, F.lit(2)), 16, 10).cast("int") + 1
    stop_hex = F.concat(
        F.left(trimmed_hex, F.length(trimmed_hex) - 2),
        F.lpad(F.hex(incremented_byte), 2, "0"),
    )
    return F.when(trimmed_hex != "", F.unhex(stop_hex))


def with_row_key(frame: DataFrame, salts: int) -> DataFrame:
    """Set `row_key` from the columns `fleet`, `sn` and `logical_key`."""
    return frame.withColumn(
        "row_key", build_row_key(aircraft_salt(salts), F.col("logical_key"))
    )


def with_key_fields(frame: DataFrame, salt_width: int = 2) -> DataFrame:
    """Parse `row_key` into `fleet`, `sn`, `optime_ms`, `id` and `key_offset_ms`, and add a `well_formed` flag.

    A key is well-formed if its logical key is valid UTF-8 with five fields, a start time in the years 1970 to 9999
    and a decimal offset. The salt is not validated. Malformed keys yield null fields instead of failing the job.
    """
    unsalted_key = F.col("_text")
    fields = F.col("_pieces")
    optime_ms = reverse_timestamp(F.get(fields, 2).try_cast("long"))
    split_df = (
        frame.withColumn(
            "_text", strip_salt(F.col("row_key"), salt_width).cast("string")
        )
        .withColumn("_pieces", F.split(unsalted_key, r"\|"))
        .withColumn("_pieces", F.when(_is_well_formed(unsalted_key, optime_ms), fields))
    )
    return with_columns_computed_once(
        split_df,
        well_formed=fields.isNotNull(),
        fleet=fields[0],
        sn=fields[1],
        optime_ms=optime_ms,
        id=fields[3],
        key_offset_ms=fields[4].cast("long"),
    ).drop("_text", "_pieces")


def extract_start_ms(key: Column) -> Column:
    """Extract `optime_ms` from a row key, or null if malformed. Unlike `with_key_fields`, this adds no columns."""
    unsalted_key = strip_salt(key).cast("string")
    start_ms = reverse_timestamp(
        F.split_part(unsalted_key, F.lit("|"), F.lit(3)).try_cast("long")
    )
    return F.when(_is_well_formed(unsalted_key, start_ms), start_ms)


def filter_well_formed_keys(frame: DataFrame) -> DataFrame:
    """Filter to rows with a well-formed `row_key` and add the parsed key fields."""
    return with_key_fields(frame).where("well_formed").drop("well_formed")


def _is_well_formed(unsalted_key: Column, optime_ms: Column) -> Column:
    return (
        F.is_valid_utf8(unsalted_key)
        & matches_fully(unsalted_key, LOGICAL_KEY_PATTERN)
        & (optime_ms <= MAX_START_MS)
    )
