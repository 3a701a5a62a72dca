"""Readers for datasets: directories of Parquet exports, each named `<table>.parquet`."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saltwing import schema
from saltwing.sources.files import HadoopFileSystem
from saltwing.sources.kinds import CELLS, SERIES_ROWS
from saltwing.sources.tables import Table
from saltwing.sources.warehouse import Warehouse
from saltwing.sources.workspace import new_scratch_dir

EXPORT_SCHEMAS = {
    "event_lines": schema.LINE_SCHEMA,
    "param_lines": schema.LINE_SCHEMA,
    "event_store": schema.CELL_SCHEMA,
    "legacy_store": schema.CELL_SCHEMA,
    "param_store": schema.SERIES_ROW_SCHEMA,
    "event_changes": schema.CHANGE_SCHEMA,
    "key_requests": schema.KEY_REQUEST_SCHEMA,
    "aircraft_requests": schema.AIRCRAFT_REQUEST_SCHEMA,
    "table_specs": schema.TABLE_SPEC_SCHEMA,
}

# Table namespace and name suffix for exports of the key/value store.
STORE_NAMESPACE = "store"
STORE_SUFFIX = "_store"

# Typical maximum size of a Parquet row group, the smallest unit that a task can read.
_ROW_GROUP_BYTES = 128 << 20

# Below this size, parsing an export on one core is faster than repartitioning it.
MIN_DEALT_BYTES = 1 << 20


def get_export_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def list_export_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the exports in a directory."""
    return [
        entry.removesuffix(".parquet")
        for entry in HadoopFileSystem(spark).names(folder)
        if entry.endswith(".parquet")
    ]


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known export with its declared schema."""
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(
        get_export_path(folder, name)
    )


def read_lines(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an export of raw lines.

    Parsing costs far more than reading, so an export with too few row groups for the available cores is repartitioned.
    """
    lines = read_export(spark, folder, name)
    cores = spark.sparkContext.defaultParallelism
    if (
        not MIN_DEALT_BYTES
        <= HadoopFileSystem(spark).size(get_export_path(folder, name))
        < cores * _ROW_GROUP_BYTES // 2
    ):
        return lines
    non_empty_partitions = len(
        lines.select(F.spark_partition_id()).distinct().take(cores)
    )
    return lines.repartition(cores) if non_empty_partitions < cores // 2 else lines


def attach_export(warehouse: Warehouse, table_name: str, path: str) -> Table:
    """Register an export of cells or series rows as a warehouse table without copying its files."""
    kind = (
        SERIES_ROWS
        if "offset_bytes" in warehouse.spark.read.parquet(path).columns
        else CELLS
    )
    return warehouse.table(table_name).ensure().attach(path, kind)


def open_store(spark: SparkSession, folder: str, *names: str) -> Warehouse:
    """Create a warehouse whose `store` namespace holds the named store exports, by default all those in `folder`."""
    warehouse = Warehouse.fresh(spark)
    for name in names or [
        name for name in list_export_names(spark, folder) if name.endswith(STORE_SUFFIX)
    ]:
        attach_export(
            warehouse, f"{STORE_NAMESPACE}:{name}", get_export_path(folder, name)
        )
    return warehouse


def open_store_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Create a table initialised from one store export. Writes to the table do not modify the export."""
    return open_store(spark, folder, name).table(f"{STORE_NAMESPACE}:{name}")


@contextmanager
def ordinary_tables(spark: SparkSession, folder: str) -> Iterator[str]:
    """Register the dataset's non-telemetry tables in a temporary Spark catalog database, and yield its name.

    The tables are external, so their files are kept when the database is dropped on exit.
    """
    database = f"dataset_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION {{location}}",
        location=new_scratch_dir(spark, "catalog"),
    )
    try:
        for name in list_export_names(spark, folder):
            if name not in EXPORT_SCHEMAS and not name.endswith(STORE_SUFFIX):
                path = HadoopFileSystem(spark).absolute(get_export_path(folder, name))
                spark.catalog.createTable(f"{database}.{name}", path, source="parquet")
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
