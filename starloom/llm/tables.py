"""Corpus table schemas and the session settings for reading them."""

from pyspark.sql import DataFrame, SparkSession

from starloom.session import SQL_DEFAULTS, configure
from starloom.sources.files import Folder
from starloom.sources.tables import Table

# Spark's default batch sizes assume small rows. These settings keep batches of whole documents small.
TEXT_DEFAULTS = SQL_DEFAULTS | {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Table("labels", {"doc_id": "bigint", "quality": "int"})
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
EMBEDDINGS = Table(
    "embeddings", {"vec_id": "bigint", "embedding": "array<float>", "label": "int"}
)
PAGES = Table("pages", {"page_id": "bigint", "url": "string", "html": "string"})
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)


def read_table(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read the table's declared columns and cast them to its schema, since integer widths vary between corpora."""
    df = configure(spark, TEXT_DEFAULTS).read.parquet(
        Folder(spark, input_dir) / table.file_name
    )
    return df.select(
        *(df[name].cast(data_type) for name, data_type in table.columns.items())
    )
