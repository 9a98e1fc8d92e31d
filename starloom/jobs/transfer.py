"""Import and export tables between the warehouse and external Spark data sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.readers import cast_to_schema
from starloom.sources.tables import INPUT_TABLES, get_table_by_name
from starloom.sources.warehouse import Warehouse

# CSV dialect of database dumps: header row, doubled quotes, multiline quoted values, and "" distinct from null.
_CSV = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}

READ_OPTIONS = {
    # The default nullValue is the empty string, which would make Spark read "" as null too.
    "csv": _CSV | {"nullValue": "\0"},
    # Read numbers as strings and cast later, because schema inference would turn exact prices into doubles.
    "json": {"primitivesAsString": "true"},
    "jdbc": {"preferTimestampNTZ": "true"},
}
WRITE_OPTIONS = {
    "csv": _CSV | _TIMESTAMP_OPTIONS,
    "json": _TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"},
}


def import_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    table: str,
    data_format: str,
    options: Mapping[str, str]
) -> DataFrame:
    """Overwrite a table with the rows of a Spark data source, such as csv, json, orc or jdbc.

    ``options``, including ``path``, are passed to the Spark reader. A missing column or a value that cannot
    be cast to its declared type fails the job and leaves the table unchanged. Multiline CSV files are not
    splittable, so a large dump should be supplied as many files.
    """
    table_def = get_table_by_name(table, INPUT_TABLES)
    read_options = (
        {"mode": "FAILFAST"} | READ_OPTIONS.get(data_format, {}) | dict(options)
    )
    df = cast_to_schema(spark.read.load(format=data_format, **read_options), table_def)
    return Warehouse(spark, input_dir, output_dir).store(table_def, df)


def export_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    table: str,
    data_format: str,
    options: Mapping[str, str]
) -> DataFrame:
    """Write a table's current contents to a Spark data sink, for consumers that do not use this library.

    ``options``, including ``path``, are passed to the Spark writer. The target must not already exist.
    """
    warehouse = Warehouse(spark, input_dir, output_dir)
    df = warehouse.read(get_table_by_name(table, warehouse.tables()))
    df.write.format(data_format).options(
        **WRITE_OPTIONS.get(data_format, {}) | dict(options)
    ).save()
    return df
