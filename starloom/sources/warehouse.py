"""Read tables and update them in atomic multi-table transactions.

A warehouse consists of a read-only input directory and an output directory. Data files are never modified
or deleted, so readers are isolated from writers and an interrupted job leaves no partial writes visible.
"""

import logging
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.calendar import to_naive_utc, utc_now
from starloom.session import configure, make_unique_path, scratch
from starloom.sources.commits import (
    Commit,
    Run,
    read_latest_commit_from,
    read_latest_commit,
    publish_commit,
    read_commit,
)
from starloom.sources.files import Folder
from starloom.sources.readers import InputReader
from starloom.sources.snapshot import Snapshot
from starloom.sources.tables import Table
from starloom.sources.transaction import WRITE_FOLDER_PATTERN, Transaction

log = logging.getLogger(__name__)

TRIAL_RUN_TIME = datetime(2024, 7, 8, 3, 0)


class Warehouse(Snapshot):
    """Read and write access to the committed tables for one job run.

    The run time identifies the run and is the load timestamp of its rows; it defaults to now.
    Without an output directory the run is a trial: it writes to a new path under the shared directory,
    and the run time defaults to a fixed value so that the result is reproducible.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        run_time: datetime | None = None,
    ):
        output = Folder(spark, output_dir or make_unique_path(spark, "output"))
        commit = read_latest_commit(output) if output_dir else Commit()
        super().__init__(
            configure(spark), InputReader(spark, input_dir), output, commit
        )
        self.run_time = to_naive_utc(
            run_time or (utc_now() if output_dir else TRIAL_RUN_TIME)
        )

    @contextmanager
    def transaction(
        self, job: str, batch_id: int | None = None
    ) -> Iterator[Transaction]:
        """Commit all writes in the block atomically. Nothing is committed if the block raises.

        The commit is marked with the run time, or with the batch id for a job that commits in batches.
        Anything ``measured`` inside the block is released on exit.
        """
        with scratch(self.spark), ThreadPoolExecutor(thread_name_prefix=job) as pool:
            transaction = Transaction(self, job, self.run_time, pool)
            yield transaction
            commit = transaction.finish(self._mark(batch_id))
        publish_commit(self.output, commit)
        self.commit = commit
        log.info(
            "%s committed for %s: %s",
            job,
            self._mark(batch_id),
            commit.runs[job].written,
        )

    def is_due(self, job: str, batch_id: int | None = None) -> bool:
        """Return False if the job has already committed this run or batch, so that restarts are idempotent."""
        last_run = self.last_run(job)
        mark = self._mark(batch_id)
        if last_run is None or mark > last_run.mark:
            return True
        if mark < last_run.mark:
            raise ValueError(
                f"{job} cannot run for {mark}: it has already run for {last_run.mark}"
            )
        log.warning("%s has already been committed for %s and is skipped", job, mark)
        return False

    def run_once(self, job: str, write: Callable[[Transaction], None]) -> None:
        """Call ``write`` in a transaction, unless the job has already committed this run."""
        if self.is_due(job):
            with self.transaction(job) as transaction:
                write(transaction)

    def store(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite one table and read it back."""
        with self.transaction(table.name) as transaction:
            transaction.replace(table, rows)
        return self.read(table)

    def start_run(self, run_time: datetime) -> None:
        """Start a new run, picking up new input files and commits from other jobs."""
        self.run_time = to_naive_utc(run_time)
        self.inputs.look_again()
        self.commit = read_latest_commit_from(self.output, self.commit)

    def last_run(self, job: str) -> Run | None:
        return self.commit.runs.get(job)

    def ends_with(self, job: str) -> bool:
        """Return True if this run of the job made the latest commit, so no job has since changed what it read."""
        last_run = self.last_run(job)
        return last_run is not None and (last_run.commit, last_run.mark) == (
            self.commit.number,
            self._mark(None),
        )

    def before(self, job: str) -> Snapshot:
        """Return the snapshot that precedes the job's first commit."""
        last_run = self.last_run(job)
        commit = (
            read_commit(self.output, last_run.first_commit - 1)
            if last_run
            else self.commit
        )
        return Snapshot(self.spark, self.inputs, self.output, commit)

    def unused_folders(self) -> list[str]:
        """List the data directories that the latest commit does not reference: old versions and aborted writes.

        These include in-progress writes, so they are safe to delete only while nothing is using the output.
        Each stream's baseline snapshot (see ``before``) is excluded, since the stream still compares against it.
        """
        streaming_jobs = (
            job for job, run in self.commit.runs.items() if isinstance(run.mark, int)
        )
        commits = [self.commit, *(self.before(job).commit for job in streaming_jobs)]
        layouts = [layout for commit in commits for layout in commit.layouts.values()]
        referenced = {
            name.partition("/month=")[0]
            for layout in layouts
            for name in (*layout.folders, *layout.patches)
        }
        tables = self.output.matches("[a-z]*")
        candidates = (
            f"{table}/{name}"
            for table in tables
            for name in self.output.matches(f"{table}/*")
        )
        return [
            self.output / name
            for name in candidates
            if WRITE_FOLDER_PATTERN.fullmatch(name) and name not in referenced
        ]

    def _mark(self, batch_id: int | None) -> str | int:
        return self.run_time.isoformat() if batch_id is None else batch_id
