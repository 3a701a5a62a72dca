"""Row and cell counts for tables. Any read failure fails the job, so counts are never partial."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing.functions.columns import (
    count_non_null_columns,
    union_with_label,
    quote_identifier,
)
from saltwing.functions.keys import decode_uint_prefix
from saltwing.operators.contents import table_rows
from saltwing.operators.scans import Scan, scan_rows, count_rows_and_cells
from saltwing.sources.kinds import CELLS
from saltwing.sources.tables import Table

# The 100 printable ASCII characters, including whitespace.
PRINTABLE_BYTES = sorted(string.printable.encode())


def count_tables(tables: Mapping[str, Table]) -> DataFrame:
    """Count the rows and cells in each table."""
    return _count_per_table(
        tables, lambda table: count_rows_and_cells(table_rows(table))
    )


def count_printable_prefixes(tables: Mapping[str, Table]) -> DataFrame:
    """Count rows and cells per table and printable first key byte. Salts below 256 start with the unprintable 0x00."""
    printable_scan = Scan(bytes([PRINTABLE_BYTES[0]]), bytes([PRINTABLE_BYTES[-1] + 1]))

    def count_by_prefix(table: Table) -> DataFrame:
        rows = scan_rows(table, printable_scan).withColumn(
            "first_byte", decode_uint_prefix(F.col("row_key"), 1)
        )
        counts = rows.groupBy("first_byte").agg(
            F.count("*").alias("row_count"), F.sum("cells").alias("cell_count")
        )
        return counts.where(F.col("first_byte").isin(PRINTABLE_BYTES))

    return _count_per_table(
        {
            name: table
            for name, table in tables.items()
            if (table.kind or CELLS).by_row_key
        },
        count_by_prefix,
    )


def count_scan(tables: Mapping[str, Table], scan: Scan) -> DataFrame:
    """Count each table's rows in the scan range, and the rows and cells that also match the scan pattern."""

    def count_matches(table: Table) -> DataFrame:
        return scan_rows(table, Scan(scan.start, scan.stop)).agg(
            F.count("*").alias("range_rows"),
            F.count_if(scan.matches()).alias("matched_rows"),
            F.coalesce(F.sum(F.when(scan.matches(), F.col("cells"))), F.lit(0)).alias(
                "matched_cells"
            ),
        )

    return _count_per_table(tables, count_matches)


def count_catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    """Count the rows, columns and non-null values of each table in a Spark catalog database."""

    def count_table(name: str) -> DataFrame:
        df = spark.table(f"{quote_identifier(database)}.{quote_identifier(name)}")
        totals = count_rows_and_cells(
            df.select(count_non_null_columns(df).alias("cells"))
        )
        return totals.select(
            "row_count", F.lit(len(df.columns)).alias("column_count"), "cell_count"
        )

    table_names = [
        entry.name
        for entry in spark.catalog.listTables(database)
        if not entry.isTemporary
    ]
    if not table_names:
        raise ValueError(f"the database {database} has no tables to count")
    return union_with_label(
        "table_name", {name: count_table(name) for name in table_names}
    )


def _count_per_table(
    tables: Mapping[str, Table], count_fn: Callable[[Table], DataFrame]
) -> DataFrame:
    if not tables:
        raise ValueError("there are no tables to count")
    return union_with_label(
        "table_name", {name: count_fn(table) for name, table in tables.items()}
    )
