"""Parse event diagnostic (LDS) text: leading `name=value;` settings followed by a free-text note."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.functions.keys import with_key_fields
from saltwing.functions.text import matches_fully, integer, word_count
from saltwing.operators.cells import event_field, pivot_cells
from saltwing.schema import OPERATION_KEYS

_SETTINGS_PATTERN = r"\A(?:\w++=[^;]*+;)*+"


def decode_diagnostics(cells: DataFrame) -> DataFrame:
    """Parse non-empty LDS text, such as `code=4D58;ch=4;vibration during climb`, into one row per key.

    `fault_code` is the uppercase hex code, `fault_number` its numeric value, `channel` the recorder channel and `note`
    all text after the settings. `status` is 'decoded' if both settings parse, 'free_text' if there are no settings,
    and 'partial' otherwise. The operation keys and `eid` are null for a malformed key.
    """
    field = event_field("ldsdata").within(cells)
    lds_df = with_key_fields(
        pivot_cells(cells.where(field.is_source()), [field]).where(
            F.col(field.name) != ""
        )
    )
    split_df = lds_df.withColumns(
        {
            "settings": F.regexp_extract(field.name, _SETTINGS_PATTERN, 0),
            "note": F.regexp_replace(field.name, _SETTINGS_PATTERN, ""),
        }
    )
    code = F.translate(_extract_setting("code"), "abcdef", "ABCDEF")
    parsed_df = split_df.withColumns(
        {
            "fault_code": F.when(matches_fully(code, "[0-9A-F]{1,8}"), code),
            "channel": integer(_extract_setting("ch")),
        }
    )
    status = (
        F.when(F.col("settings") == "", "free_text")
        .when(F.col("fault_code").isNotNull() & F.col("channel").isNotNull(), "decoded")
        .otherwise("partial")
    )
    return parsed_df.select(
        key_hex(),
        *OPERATION_KEYS,
        F.col("id").alias("eid"),
        status.alias("status"),
        "fault_code",
        F.conv("fault_code", 16, 10).cast("long").alias("fault_number"),
        "channel",
        "note",
        word_count(F.col("note")).alias("note_words"),
    )


def _extract_setting(name: str) -> Column:
    return F.regexp_extract("settings", rf"(?i)(?:\A|;){name}=([^;]*);", 1)
