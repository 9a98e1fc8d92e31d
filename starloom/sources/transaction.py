"""Write several tables to new directories that become visible in one atomic commit."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starloom.functions.calendar import timestamp_literal
from starloom.sources.commits import Commit, Layout, Run
from starloom.sources.snapshot import Snapshot, get_latest_patches, get_patch_table
from starloom.sources.tables import FOREIGN_KEYS, STAR_TABLES, Table
from starloom.sources.writers import WriteResult, parse_partition_month, write_rows

# Compaction threshold: the number of small writes that a table or month partition may accumulate.
MAX_SMALL_WRITES = 16

# Every write goes to <table>/<commit number>-<random suffix>.
WRITE_FOLDER_PATTERN = re.compile(r"\w+/\d{6,}-[0-9a-f]{12}")


class Transaction(Snapshot):
    """A set of uncommitted writes, isolated from other readers. Each table can be written once.

    Writes to different tables run as concurrent Spark jobs. Reading a table blocks until its write
    completes and then scans the files, so no later step depends on executor state.
    """

    def __init__(
        self, base: Snapshot, job: str, run_time: datetime, pool: ThreadPoolExecutor
    ):
        super().__init__(base.spark, base.inputs, base.output, base.commit.successor())
        self.job = job
        self.run_time = run_time
        self._pool = pool
        self._writes: dict[str, Future[WriteResult]] = {}
        self._id_scans: dict[Table, Future[Row]] = {}

    def stamped(self, rows: DataFrame) -> DataFrame:
        """Return the rows with ``load_dttm`` set to this transaction's run time."""
        return rows.withColumn("load_dttm", timestamp_literal(self.run_time))

    def replace(
        self, table: Table, rows: DataFrame, months: Sequence[str] | None = None
    ) -> None:
        """Overwrite the table, or only the given month partitions. Other partitions' files are left untouched."""
        if months is None:
            self._start(table, rows, Layout().with_folders)
            return
        layout = self._without_small_patches(table)
        retained_layout = replace(
            layout,
            folders=[
                name
                for name in layout.folders
                if parse_partition_month(name) not in months
            ],
        )
        if layout.inherited or layout.patches:
            self._patch(table, retained_layout, rows, removed=self.read(table, months))
        else:
            self._start(table, rows, retained_layout.with_folders)

    def append(self, table: Table, rows: DataFrame) -> None:
        self._start(table, rows, self._without_small_folders(table).with_folders)

    def upsert(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` and delete ``removed`` by primary key, without rewriting the rest of the table."""
        if self._layout(table) == Layout():
            self.replace(table, rows)
        else:
            self._patch(table, self._without_small_patches(table), rows, removed)

    def mark_staged(self, watermark: date) -> None:
        """Record that all changes to the star schema from the watermark until now are staged."""
        self.commit = replace(
            self.commit, staged_since=watermark.isoformat(), unstaged_load=None
        )

    def mark_published(self) -> None:
        """Record that the staged changes are published to the datamart, leaving only later loads pending."""
        self.commit = replace(self.commit, unlogged_load=self.commit.unstaged_load)

    def writes(self, table: Table) -> bool:
        return table.name in self._writes

    def written(self, table: Table) -> DataFrame:
        """Return only the rows that this transaction has appended or upserted."""
        return self._scan(table, self._writes[table.name].result().folders)

    def last_id(self, table: Table) -> int:
        """Return the highest id that the table has used or that a foreign key references.

        New ids are assigned above it, so orphaned orders never join to a new dimension member.
        """
        self.find_last_ids(table)
        if table.name not in self.commit.last_ids:
            self.commit.last_ids[table.name] = max(
                self._id_scans[table].result()[table.name] or 0, 0
            )
        return self.commit.last_ids[table.name]

    def find_last_ids(self, *tables: Table) -> None:
        """Start a single background scan for the maximum ids that no commit has recorded yet."""
        tables_to_scan = [
            table
            for table in tables
            if table.name not in self.commit.last_ids and table not in self._id_scans
        ]
        if not tables_to_scan:
            return
        id_columns = defaultdict(list)
        for table in tables_to_scan:
            for source, column in [
                (table, table.key[0]),
                *FOREIGN_KEYS.get(table.name, []),
            ]:
                id_columns[source].append(f"{column} AS {table.name}")
        id_dfs = (
            self.read_or_empty(source).selectExpr(*columns)
            for source, columns in id_columns.items()
        )
        ids = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), id_dfs)
        max_ids = ids.agg(*(F.max(name).alias(name) for name in ids.columns))
        self._id_scans.update(
            dict.fromkeys(tables_to_scan, self._in_background(max_ids.first))
        )

    def finish(self, mark: str | int) -> Commit:
        """Wait for all writes and return the commit that makes them visible once published."""
        for table in self._id_scans:
            self.last_id(table)
        results = {name: future.result() for name, future in self._writes.items()}
        for name in results.keys() & self.commit.last_ids.keys():
            self.commit.last_ids[name] = max(
                self.commit.last_ids[name], results[name].last_id or 0
            )
        version = self.commit.number
        last_run = self.commit.runs.get(self.job)
        counts = {name: result.counts for name, result in results.items()}
        self.commit.runs[self.job] = Run(
            last_run.first_commit if last_run else version, version, mark, counts
        )
        if not any(table.name in results for table in STAR_TABLES):
            return self.commit
        now = self.run_time.isoformat()
        unlogged, unstaged = (
            min(load or now, now)
            for load in (self.commit.unlogged_load, self.commit.unstaged_load)
        )
        return replace(self.commit, unlogged_load=unlogged, unstaged_load=unstaged)

    def _layout(self, table: Table) -> Layout:
        if table.name in self._writes:
            self._writes[table.name].result()
        return super()._layout(table)

    def _without_small_folders(self, table: Table) -> Layout:
        """Compact each month partition that has too many appends and return the resulting layout."""
        layout = self._layout(table)
        folders_by_month = defaultdict(list)
        for name in layout.folders:
            folders_by_month[parse_partition_month(name)].append(name)
        fragmented_partitions = (
            names
            for names in folders_by_month.values()
            if len(names) > MAX_SMALL_WRITES
        )
        to_compact = [
            name for names in fragmented_partitions for name in self._foldable(names)
        ]
        if not to_compact:
            return layout
        rows = self._scan(table, to_compact)
        if table.sums:
            grouped = rows.groupBy(
                *(name for name in table.columns if name not in table.sums)
            )
            rows = grouped.agg(*(F.sum(name).alias(name) for name in table.sums))
        retained_folders = [name for name in layout.folders if name not in to_compact]
        return replace(
            layout, folders=retained_folders + self._write(table, rows).folders
        )

    def _without_small_patches(self, table: Table) -> Layout:
        """Compact the table's patches if there are too many and return the resulting layout.

        Patches are merged into the base data only once their total size reaches that of the base.
        """
        layout = self._layout(table)
        if len(layout.patches) < MAX_SMALL_WRITES:
            return layout
        base_size = sum(map(self.output.size_of, layout.folders)) + (
            self.inputs.size_of(table) if layout.inherited else 0
        )
        if sum(map(self.output.size_of, layout.patches)) >= base_size:
            return Layout(folders=self._write(table, self.read(table)).folders)
        to_compact = self._foldable(layout.patches)
        compacted = self._write(
            get_patch_table(table),
            get_latest_patches(self._scan(get_patch_table(table), to_compact), table),
        )
        return replace(
            layout, patches=layout.patches[: -len(to_compact)] + compacted.folders
        )

    def _foldable(self, folders: list[str]) -> list[str]:
        """Select the newest directories for compaction.

        To limit write amplification, selection stops before one that is larger than all newer ones combined.
        """
        sizes = list(map(self.output.size_of, folders))
        start = len(folders) - 2
        while start > 0 and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return folders[start:]

    def _patch(
        self, table: Table, layout: Layout, rows: DataFrame, removed: DataFrame | None
    ) -> None:
        rows = rows.withColumn("removed", lit(None))
        if removed is not None:
            rows = rows.unionByName(
                removed.select(*table.key, lit(True).alias("removed")),
                allowMissingColumns=True,
            )
        patches = rows.withColumn("commit_number", lit(self.commit.number))
        self._start(
            table, patches, layout.with_patches, stored_as=get_patch_table(table)
        )

    def _start(
        self,
        table: Table,
        rows: DataFrame,
        build_layout: Callable[[list[str]], Layout],
        stored_as: Table | None = None,
    ) -> None:
        """Start a background write. ``build_layout`` takes the new directories and returns the table's layout."""

        def write() -> WriteResult:
            result = self._write(stored_as or table, rows)
            self.commit.layouts[table.name] = build_layout(result.folders)
            return result

        if table.name in self._writes:
            raise ValueError(f"{table.name} is written twice in one transaction")
        self.commit.tables[table.name] = table
        self.commit.written_in[table.name] = self.commit.number
        self._writes[table.name] = self._in_background(write)

    def _write(self, table: Table, rows: DataFrame) -> WriteResult:
        return write_rows(
            rows,
            table,
            self.output,
            f"{table.name}/{self.commit.number:06d}-{uuid.uuid4().hex[:12]}",
        )

    def _in_background(self, func: Callable) -> Future:
        return self._pool.submit(inheritable_thread_target(self.spark)(func))
