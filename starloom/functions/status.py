"""Order status expressions. Matching is exact, so ``Done`` and ``done `` are unknown statuses."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, coalesce, col, count_if, lit

# Order statuses, in lifecycle sequence.
ORDER_STAGES = ("created", "in progress", "delivery", "done")
OPEN_STAGES = ORDER_STAGES[:-1]
DONE = ORDER_STAGES[-1]


def _count_column_name(status: str) -> str:
    return f"count_order_{status.replace(' ', '_')}"


STATUS_COUNT_COLUMNS = tuple(
    _count_column_name(status) for status in (*ORDER_STAGES, "not done")
)


def stage_rank() -> Column:
    """Return the status's position in ``ORDER_STAGES`` (1 to 4), or 0 if it is unknown or null."""
    rank = array_position(lit(list(ORDER_STAGES)), col("order_status"))
    return coalesce(rank, lit(0)).cast("int")


def count_status(status: str) -> Column:
    return count_if(col("order_status") == status).alias(_count_column_name(status))


def count_not_done() -> Column:
    """Count the orders that are not done. A null status counts as neither done nor not done."""
    return count_if(col("order_status") != DONE).alias(_count_column_name("not done"))
