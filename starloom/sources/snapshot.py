"""Read tables as of a given commit."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, desc, isnull

from starloom.operators.ranking import top_per_group
from starloom.sources.commits import Commit, Layout
from starloom.sources.files import Folder
from starloom.sources.readers import InputReader, create_empty_df
from starloom.sources.tables import INPUT_TABLES, Table
from starloom.sources.writers import parse_partition_month, month_partition_column


def get_patch_table(table: Table) -> Table:
    """Return the unpartitioned table that stores upserts, with a commit number for ordering and a tombstone flag."""
    columns = table.columns | {"commit_number": "bigint", "removed": "boolean"}
    return Table(table.name, columns, table.key, cluster=table.cluster)


def get_latest_patches(patches: DataFrame, table: Table) -> DataFrame:
    """Return the latest patch for each key. Within a commit, an upsert takes precedence over a delete."""
    return top_per_group(patches, table.key, [desc("commit_number"), "removed"])


class Snapshot:
    """All tables as of one commit. A table is read from the input until a job has written it to the output."""

    def __init__(
        self, spark: SparkSession, inputs: InputReader, output: Folder, commit: Commit
    ):
        self.spark = spark
        self.inputs = inputs
        self.output = output
        self.commit = commit

    def exists(self, table: Table) -> bool:
        return self._layout(table).inherited or table.name in self.commit.layouts

    def is_newer(self, table: Table, *others: Table) -> bool:
        """Return True if the table was last written in a later commit than each of the others."""
        written_in = self.commit.written_in
        return all(
            written_in.get(table.name, 0) > written_in.get(other.name, 0)
            for other in others
        )

    def tables(self) -> list[Table]:
        """Return all readable tables, including staging, quarantine and report tables."""
        input_tables = {
            table.name: table for table in INPUT_TABLES if self.exists(table)
        }
        return list((self.commit.tables | input_tables).values())

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def read(self, table: Table, months: Sequence[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given month partitions."""
        if not self.exists(table):
            raise FileNotFoundError(
                f"{table.name} is neither in {self.inputs.path} nor in {self.output.path}"
            )
        return self.read_or_empty(table, months)

    def read_all(self, *tables: Table) -> list[DataFrame]:
        """Read several tables, listing their files and validating their schemas concurrently."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self.read), table)
                for table in tables
            ]
        return [future.result() for future in futures]

    def read_or_empty(
        self, table: Table, months: Sequence[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table does not exist yet."""
        layout = self._layout(table)
        folders = [
            name
            for name in layout.folders
            if months is None or parse_partition_month(name) in months
        ]
        if not layout.inherited:
            df = self._scan(table, folders)
        elif folders:
            df = self.inputs.read(table).unionByName(self._scan(table, folders))
        else:
            df = self.inputs.read(table)
        if layout.patches:
            df = self._patched(table, df, layout.patches)
        return (
            df
            if months is None
            else df.where(month_partition_column(table).isin(*months))
        )

    def months_touched(self, table: Table, df: DataFrame) -> list[str] | None:
        """Return the month partitions that ``df`` affects, or None (all) if the table is not partitioned yet."""
        layout = self._layout(table)
        if layout.inherited or not layout.folders:
            return None
        return df.agg(collect_set(month_partition_column(table))).first()[0]

    def _layout(self, table: Table) -> Layout:
        return self.commit.layouts.get(table.name) or Layout(
            inherited=self.inputs.has(table)
        )

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, table)
        reader = self.spark.read.schema(table.ddl).option("recursiveFileLookup", True)
        return reader.parquet(*(self.output / name for name in folders))

    def _patched(
        self, table: Table, base_df: DataFrame, folders: Sequence[str]
    ) -> DataFrame:
        patches = self._scan(get_patch_table(table), folders)
        latest_patches = (
            get_latest_patches(patches, table) if len(folders) > 1 else patches
        )
        upserts = latest_patches.where(isnull("removed")).select(*table.columns)
        return upserts.unionByName(base_df.join(patches, list(table.key), "left_anti"))
