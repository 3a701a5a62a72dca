"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "node lower block shard slot pool weight words position content version doc row name draw count copies vector "
    "fingerprint component_id probabilities findings token_ids host path scope pattern _salt _computed a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "\x00 nul \x1c\x1d\x85 separators\xa0and\N{EM SPACE}wide\N{IDEOGRAPHIC SPACE} blanks \N{LINE SEPARATOR} \xa0",
    "it's  they'll\n\n\nWE'RE \n x   \n",
    "ÄRGER straße İstanbul 日本語のテキスト 🙂🙂 ½ ٣ — «quoted»",
    "a <|endoftext|> b\n\n<|endoftext|>\n\n\n<|endoftext|>",
    "a" * 3001 + " " * 500 + "=" * 777 + "\n" * 33 + "12345" * 50,
]


def table(spark: SparkSession, rows, schema: str, num_partitions: int = 3) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) pairs, adding columns that collide with the operators' internal names."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def embeddings(spark: SparkSession, rows, element_type: str = "float") -> DataFrame:
    return with_conflicting_columns(
        table(spark, rows, f"vec_id long, embedding array<{element_type}>")
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    syllables = "ta ne ro shi lu ver an keit ble or ми é".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
