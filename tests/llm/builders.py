"""Builders for small test DataFrames and synthetic text."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = "id anchor bucket block part size shard slot group row score spans start ids draw weight kept count step"


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (``doc_id``, ``text``) rows, with extra columns to expose name collisions."""
    return with_colliding_columns(make_df(spark, rows, "doc_id long, text string"))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMN_NAMES.split()}
    )


def random_words(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def random_text(
    seed: int, num_words: int = 60, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(random_words(seed, num_words, alphabet))


def read_sample_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(data_dir / f"{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
