"""Parse typed values from strings. Invalid input returns null, and results do not depend on the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from saltwing.schema import DAY_MS

TIMESTAMP_PATTERN = (
    r"\d{4}-\d{1,2}-\d{1,2}T\d{1,2}:\d{1,2}:\d{1,2}\.\d{1,9}(?:Z|[+-]\d{2}(?::?\d{2})?)"
)
INTEGER_PATTERN = r" *[+-]?\d+ *"

# Characters that make up a word. Any other character, including a non-ASCII letter, is a delimiter.
WORD_CHARACTERS = "A-Za-z0-9"

# Accepted boolean literals (case-insensitive).
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


class DateFormat(NamedTuple):
    """A Spark date pattern and a validation regex, needed because the pattern alone does not enforce field widths."""

    pattern: str
    shape: str = ".*"


# The date format required by the search collection, and the supported input formats in the order they are tried.
COLLECTION_DATE_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
DATE_FORMATS = (
    DateFormat("MMMM d, yyyy", r"[A-Za-z]+ \d{1,2}, \d{4}"),
    DateFormat("yyyy-MM-dd", r"\d{4}-\d{2}-\d{2}"),
    DateFormat("MMMM d,yyyy", r"[A-Za-z]+ \d{1,2},\d{4}"),
    DateFormat(COLLECTION_DATE_PATTERN, r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z"),
)


def matches_fully(text: Column, regex: str) -> Column:
    """Check whether the entire string matches a regex. A trailing newline is not ignored."""
    return text.rlike(rf"\A(?:{regex})\z")


def time_ms(text: Column) -> Column:
    """Parse an ISO timestamp, truncating to epoch milliseconds. Fractional seconds and a time zone are required."""
    return F.when(
        matches_fully(text, TIMESTAMP_PATTERN),
        F.unix_millis(text.try_cast("timestamp")),
    )


def integer(text: Column) -> Column:
    """Parse a signed 32-bit decimal integer, allowing leading and trailing spaces."""
    return F.when(matches_fully(text, INTEGER_PATTERN), text.try_cast("int"))


def flag(text: Column) -> Column:
    """Parse a common boolean literal, allowing leading and trailing spaces."""
    is_true, is_false = (
        matches_fully(text, f"(?i) *(?:{'|'.join(words)}) *")
        for words in (TRUE_WORDS, FALSE_WORDS)
    )
    return F.when(is_true, True).when(is_false, False)


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[{WORD_CHARACTERS}]+"))


def count_phrase_occurrences(text: Column, *phrase: str) -> Column:
    """Count whole-word occurrences of a phrase, ignoring ASCII case."""
    pattern = f"[^{WORD_CHARACTERS}]+".join(map(re.escape, phrase))
    return F.regexp_count(
        text, F.lit(f"(?i)(?<![{WORD_CHARACTERS}]){pattern}(?![{WORD_CHARACTERS}])")
    )


def utc_day(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch_ms / DAY_MS).cast("int"))


def utc_month(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC month formatted as YYYY-MM."""
    return F.substring_index(utc_day(epoch_ms).cast("string"), "-", 2)


def parse_date(
    text: Column, formats: Sequence[DateFormat] = DATE_FORMATS, zone: str = "UTC"
) -> Column:
    """Parse a local time in `zone` to struct(format_no, instant) with the first matching format, or return null."""
    text_with_zone = F.concat(text, F.lit(f" {zone}"))
    attempts = []
    for format_no, (pattern, regex) in enumerate(formats, start=1):
        timestamp = F.try_to_timestamp(text_with_zone, F.lit(f"{pattern} VV"))
        parsed = F.struct(
            F.lit(format_no).alias("format_no"), timestamp.alias("instant")
        )
        attempts.append(
            F.when(matches_fully(text, regex) & timestamp.isNotNull(), parsed)
        )
    return F.coalesce(*attempts)


def format_timestamp(
    timestamp: Column, pattern: str = COLLECTION_DATE_PATTERN, zone: str = "UTC"
) -> Column:
    """Format a timestamp as local time in `zone`."""
    # Unlike date_format, the JSON writer accepts an explicit time zone.
    json_str = F.to_json(
        F.struct(timestamp.alias("instant")),
        {"timestampFormat": pattern, "timeZone": zone},
    )
    return F.get_json_object(json_str, "$.instant")


def collection_date(text: Column) -> Column:
    """Convert a date in any supported format to the search collection's format."""
    return format_timestamp(parse_date(text)["instant"])
