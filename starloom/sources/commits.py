"""The commit log: numbered JSON files that record which Parquet folders make up each table.

Parquet has no transactions. Jobs therefore only write new folders, then switch all their tables
atomically by publishing a single new log file.
"""

import json
from copy import deepcopy
from dataclasses import asdict, dataclass, field, replace

from starloom.sources.files import Folder
from starloom.sources.tables import Table


class ConcurrentCommitError(RuntimeError):
    """Raised when another job committed first. This job changed nothing and can be retried."""


@dataclass(frozen=True)
class Layout:
    """The storage layout of a table.

    The table consists of the rows in ``folders``, plus those of the input table if ``inherited`` is set.
    Rows in ``patches`` replace or delete older rows with the same key.
    """

    inherited: bool = False
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)

    def with_folders(self, folders: list[str]) -> "Layout":
        return replace(self, folders=self.folders + folders)

    def with_patches(self, patches: list[str]) -> "Layout":
        return replace(self, patches=self.patches + patches)


@dataclass(frozen=True)
class Run:
    """A job's first and latest commit numbers, with the latest commit's load time or batch number and rows written."""

    first_commit: int
    commit: int
    mark: str | int
    written: dict[str, dict[str, int]]


@dataclass(frozen=True)
class Commit:
    """The full state of an output folder: its tables, the last assigned ids and each job's latest run.

    ``written_in`` maps each table to the commit number that last wrote it. ``unlogged_load`` is the earliest
    run time of the writes to the star not yet reflected in a published report. ``unstaged_load`` is the earliest
    run time of the writes since changes were last staged, and ``staged_since`` is the watermark that staging used.
    """

    number: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    layouts: dict[str, Layout] = field(default_factory=dict)
    last_ids: dict[str, int] = field(default_factory=dict)
    runs: dict[str, Run] = field(default_factory=dict)
    written_in: dict[str, int] = field(default_factory=dict)
    unlogged_load: str | None = None
    unstaged_load: str | None = None
    staged_since: str | None = None

    def successor(self) -> "Commit":
        """Return a deep copy with the next commit number, for a transaction to update."""
        return replace(deepcopy(self), number=self.number + 1)


def _commit_file_name(number: int) -> str:
    return f"_commits/{number:012d}.json"


def read_latest_commit(output: Folder) -> Commit:
    file_name = output.last_match("_commits/*.json")
    return read_commit(output, int(file_name.removesuffix(".json")) if file_name else 0)


def read_latest_commit_from(output: Folder, known_commit: Commit) -> Commit:
    """Probe forward to the latest commit, avoiding a listing of the log, which grows with every micro-batch."""
    number = known_commit.number
    while output.has(_commit_file_name(number + 1)):
        number += 1
    return (
        known_commit if number == known_commit.number else read_commit(output, number)
    )


def read_commit(output: Folder, number: int) -> Commit:
    """Read a commit by number. Commit 0 is the initial state, in which every table comes from the input."""
    if number == 0:
        return Commit()
    record = json.loads(output.read_text(_commit_file_name(number)))
    for section, entry_cls in {"tables": Table, "layouts": Layout, "runs": Run}.items():
        record[section] = {
            name: entry_cls(**fields) for name, fields in record[section].items()
        }
    return Commit(**record)


def publish_commit(output: Folder, commit: Commit) -> None:
    try:
        output.publish_text(
            _commit_file_name(commit.number), json.dumps(asdict(commit), indent=1)
        )
    except FileExistsError as exc:
        raise ConcurrentCommitError(
            f"commit {commit.number} of {output.path} was made by another job"
        ) from exc
