"""Helpers for inspecting the physical plans that a job executes."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

_UNSCALABLE_PLAN_PATTERNS = {
    "a join without keys": r"CartesianProduct|BroadcastNestedLoopJoin",
    "rows sent through Python": r"EvalPython|InPandas|InArrow",
    "a window over the whole table": r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )",
}


def get_query_plan(rows: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output as a string. Capturing stdout would interleave the plans of concurrent jobs."""
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), mode
    )


def assert_scalable(rows: DataFrame) -> None:
    plan = get_query_plan(rows)
    for description, pattern in _UNSCALABLE_PLAN_PATTERNS.items():
        assert not re.search(pattern, plan), f"{description} in\n{plan}"


@contextmanager
def each_step(look_at: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call ``look_at`` on each DataFrame before it is written or checkpointed within this context."""

    def with_callback(method):
        def wrapper(rows, *args):
            look_at(rows)
            return method(rows, *args)

        return wrapper

    patches = {
        "write": property(with_callback(DataFrame.write.fget)),
        "checkpoint": with_callback(DataFrame.checkpoint),
    }
    with patch.multiple(DataFrame, **patches):
        yield
