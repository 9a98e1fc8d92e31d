"""Read input tables and validate them against their declared schemas."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnotnull, lit, raise_error, when

from starloom.sources.files import Folder
from starloom.sources.tables import Table

# By default, the streaming file source silently skips files more than a week older than the newest one.
_UNLIMITED_FILE_AGE = "36500d"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input or has a different type."""


class InputReader:
    """Reader for the input directory, where each table is a file or directory named ``<name>.parquet``.

    File listings are cached per table, so all steps of a run see the same rows even if more files arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._checked: set[str] = set()
        self._opened: dict[Table, DataFrame] = {}
        self.path = self._folder.path

    def has(self, table: Table) -> bool:
        return table.name in self._checked or self._folder.has(table.file_name)

    def size_of(self, table: Table) -> int:
        return self._folder.size_of(table.file_name)

    def read(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._check(table)
            self._opened[table] = self._spark.read.schema(table.ddl).parquet(
                self._folder / table.file_name
            )
        return self._opened[table]

    def look_again(self) -> None:
        """Invalidate the cached file listings so that later reads pick up new files."""
        self._opened.clear()

    def stream(self, table: Table, files_per_batch: int) -> DataFrame:
        self._check(table)
        # The file source requires a directory or a glob, so wrap a single file's name in a glob pattern.
        name = (
            f"{{{table.file_name}}}"
            if self._folder.has_file(table.file_name)
            else table.file_name
        )
        reader = self._spark.readStream.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
        )
        return reader.schema(table.ddl).parquet(self._folder / name)

    def _check(self, table: Table) -> None:
        """Validate the schema. Otherwise Spark reads a missing column as nulls, which a merge would persist."""
        if table.name in self._checked:
            return
        actual_types = dict(
            self._spark.read.parquet(self._folder / table.file_name).dtypes
        )
        mismatches = [
            f"{name} should be {dtype} but is {actual_types.get(name, 'missing')}"
            for name, dtype in table.columns.items()
            if actual_types.get(name) != dtype and name not in table.optional
        ]
        if mismatches:
            raise SchemaMismatchError(f"{table.name}: {'; '.join(mismatches)}")
        self._checked.add(table.name)


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast external data to the table's schema. An invalid cast fails the job regardless of ANSI mode."""
    missing = [name for name in table.columns if name not in df.columns]
    if missing:
        raise SchemaMismatchError(f"{table.name}: no column {', '.join(missing)}")

    def cast_or_raise(name: str, dtype: str) -> Column:
        value = col(name).try_cast(dtype)
        error_message = concat(
            lit(f"{table.name}.{name} should be {dtype} but holds "),
            col(name).cast("string"),
        )
        return (
            when(value.isNull() & isnotnull(name), raise_error(error_message))
            .otherwise(value)
            .alias(name)
        )

    return df.select(
        *(cast_or_raise(name, dtype) for name, dtype in table.columns.items())
    )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
