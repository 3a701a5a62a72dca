"""Row key migrations: resalting, converting text keys to binary, and mapping back to text for legacy readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saltwing.functions.columns import key_hex
from saltwing.functions.keys import (
    TEXT_SALT_DIGITS,
    strip_salt,
    salt_from_hash,
    string_hash,
    text_key,
    with_key_fields,
    with_row_key,
)
from saltwing.functions.text import matches_fully
from saltwing.layout import STANDARD_LAYOUT, Layout
from saltwing.operators.cells import BUNDLE_KEY, CELL_KEY, bundle_cells, latest_version
from saltwing.operators.lines import accepted
from saltwing.sources.key_ranges import repartition_by_key_range
from saltwing.sources.key_sets import KeySet
from saltwing.sources.kinds import CELLS, REJECTED_CELLS
from saltwing.sources.tables import Table


def get_cell_quarantine(table: Table) -> Table:
    """Return the quarantine table for cells that could not be migrated to `table` because of a malformed key."""
    return table.companion("unmoved", REJECTED_CELLS)


def resalt(cells: DataFrame, target: Table, layout: Layout) -> Table:
    """Create `target` with a new layout and write the cells to it with new salts.

    Salts are recomputed, which repairs incorrectly salted rows and merges the resulting duplicates cell by cell. An
    empty target with the same layout, such as one left by a failed run, is reused.
    """
    snapshot = target.ensure(layout).newest()
    if snapshot.segments or snapshot.layout != layout:
        raise FileExistsError(f"the table at {target.path} exists")
    return target.upsert(
        _rekey_cells(cells, _parse_binary_keys, target), CELLS, ranged=True
    )


def migrate_text_keys(legacy_cells: DataFrame, target: Table) -> KeySet:
    """Upsert cells with text keys into a binary-keyed event table and return their new keys.

    Migrated cells keep their version and lose ties, so they never overwrite a cell with the same or a newer version.
    """
    rekeyed_cells = _rekey_cells(legacy_cells, _parse_text_keys, target)
    target.upsert(
        rekeyed_cells.withColumn("origin", F.lit("legacy")), CELLS, ranged=True
    )
    return KeySet(target.versions().where("origin = 'legacy'").select("row_key"))


def map_to_text_keys(
    validated_lines: DataFrame,
    salt_input: Column,
    num_salts: int = STANDARD_LAYOUT.salts,
) -> DataFrame:
    """Map the binary keys of accepted lines to text keys, salted using `salt_input` from each key's latest line."""
    # Lines with the same key can refer to different aircraft only if a key field contains "|". Don't shuffle other lines' text.
    tie_breaker = F.when(
        F.substring_index("logical_key", "|", 5) != F.col("logical_key"), F.col("line")
    )
    latest_salt_input = F.max_by(salt_input, F.struct("loaded_at", tie_breaker))
    salted_keys = (
        accepted(validated_lines)
        .groupBy("row_key")
        .agg(
            salt_from_hash(string_hash(latest_salt_input), num_salts).alias("text_salt")
        )
    )
    unsalted_key = strip_salt(F.col("row_key")).cast("string")
    return salted_keys.select(
        key_hex(),
        "text_salt",
        text_key(F.col("text_salt"), unsalted_key).alias("text_key"),
    )


def _rekey_cells(
    cells: DataFrame, parse_keys: Callable[[DataFrame], DataFrame], target: Table
) -> DataFrame:
    """Quarantine cells with malformed keys and return the latest version of the rest, range partitioned by new key."""
    malformed_cells = (
        parse_keys(cells)
        .where("NOT well_formed")
        .select(*REJECTED_CELLS.keys, "cell_value")
        .distinct()
    )
    get_cell_quarantine(target).upsert(malformed_cells, REJECTED_CELLS)
    bundles = with_row_key(
        parse_keys(bundle_cells(cells)).where("well_formed"), target.layout.salts
    )
    partitioned_cells = repartition_by_key_range(
        bundles, *BUNDLE_KEY, unfolded=cells.count()
    ).select(*BUNDLE_KEY, F.inline("cells"))
    # Duplicates share a partition, so deduplication needs no extra shuffle. A cell has at most 65,536, one per old salt.
    return (
        partitioned_cells.groupBy(*BUNDLE_KEY, "family", "qualifier")
        .agg(latest_version())
        .select(*CELL_KEY, "latest.*")
    )


def _parse_binary_keys(rows: DataFrame) -> DataFrame:
    return with_key_fields(rows).withColumn("logical_key", strip_salt(F.col("row_key")))


def _parse_text_keys(rows: DataFrame) -> DataFrame:
    prefix_length = TEXT_SALT_DIGITS + 1
    has_salt = matches_fully(
        F.decode(F.substring("row_key", 1, prefix_length), "ISO-8859-1"), r"\d+\|"
    )
    return with_key_fields(rows, prefix_length).withColumns(
        {
            "well_formed": F.col("well_formed") & has_salt,
            "logical_key": strip_salt(F.col("row_key"), prefix_length),
        }
    )
