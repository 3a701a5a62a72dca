"""A catalog of named tables, grouped into namespaces."""

from __future__ import annotations

from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from saltwing.sources.files import HadoopFileSystem
from saltwing.sources.tables import Table
from saltwing.sources.workspace import new_scratch_dir

_NAMESPACE_SUFFIX = ".namespace"
_TABLE_SUFFIX = ".table"


class Warehouse:
    """A directory of tables named `namespace:table` or `table`. Names are case-sensitive and allow any character."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Return an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which does not have to exist yet."""
        if not name:
            raise ValueError("a table needs a name")
        *namespace, table_name = (quote(part, safe="") for part in name.split(":", 1))
        path_parts = [
            self.root,
            *(part + _NAMESPACE_SUFFIX for part in namespace),
            table_name + _TABLE_SUFFIX,
        ]
        return Table(self.spark, "/".join(path_parts))

    def tables(self, namespace: str | None = None) -> dict[str, Table]:
        """Return all tables keyed by qualified name, or the tables in `namespace` keyed by unqualified name."""
        fs = HadoopFileSystem(self.spark)
        directory = (
            self.root
            if namespace is None
            else f"{self.root}/{quote(namespace, safe='')}{_NAMESPACE_SUFFIX}"
        )
        tables_by_name = {}
        for entry in fs.names(directory):
            if entry.endswith(_TABLE_SUFFIX):
                tables_by_name[unquote(entry.removesuffix(_TABLE_SUFFIX))] = Table(
                    self.spark, f"{directory}/{entry}"
                )
            elif entry.endswith(_NAMESPACE_SUFFIX):
                child_namespace = unquote(entry.removesuffix(_NAMESPACE_SUFFIX))
                tables_by_name |= {
                    f"{child_namespace}:{name}": table
                    for name, table in self.tables(child_namespace).items()
                }
        return tables_by_name
