"""Reference DuckDB SQL queries that define each job's expected output over the input tables.

A job's query is ``sql/<job>.sql`` in its package. It is written for clarity, not speed, and the tests
compare the job's output against it. ``$name`` expands to the shared query ``plans/sql/<name>.sql``.
The load timestamp is that of a dry run, and ids that a job may assign arbitrarily are null.
"""

from collections.abc import Callable
from importlib.resources import files
from string import Template


def load_job_sql(job: Callable) -> str:
    """Load a job's reference SQL. Raises ``FileNotFoundError`` for approximate and ML jobs, which have none."""
    return _render_sql_template(job.__module__.rpartition(".")[0], job.__name__)


def load_shared_sql(name: str) -> str:
    return _render_sql_template("starloom.plans", name)


def _render_sql_template(package: str, name: str) -> str:
    template = Template(
        (files(package) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )
    return template.substitute(
        {
            identifier: load_shared_sql(identifier)
            for identifier in template.get_identifiers()
        }
    )
