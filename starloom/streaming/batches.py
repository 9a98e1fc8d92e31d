"""Run a streaming query that commits each micro-batch exactly once.

Spark's checkpoint records the files in each batch, and the commit records the last batch id written.
A batch that Spark replays after a restart is therefore detected and not written again.

These jobs accept arbitrarily late data, so their state never expires. State that grows with order
volume is stored in tables partitioned by month, and a batch reads only the partitions it affects.
Such streams have no stateful operators, which also lets adaptive query execution handle skewed keys.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from starloom.functions.calendar import utc_now
from starloom.sources.transaction import Transaction
from starloom.sources.warehouse import Warehouse

FILES_PER_BATCH = 1000


def commit_batches(
    warehouse: Warehouse,
    job: str,
    stream: DataFrame,
    write_batch: Callable[[Transaction, DataFrame], None],
    poll_seconds: int | None = None,
) -> None:
    """Call ``write_batch`` for each micro-batch, in its own transaction and with its own load timestamp.

    Returns once the files available at startup are processed. With ``poll_seconds``, keeps polling
    for new files until the query is stopped.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        warehouse.start_run(utc_now())
        if warehouse.is_due(job, batch_id):
            with warehouse.transaction(job, batch_id) as tx:
                write_batch(tx, batch)
        else:
            # A replayed batch must still be evaluated, or streaming aggregation state is not updated.
            batch.write.format("noop").mode("overwrite").save()

    writer = stream.writeStream.foreachBatch(commit_batch).outputMode("update")
    writer = writer.option("checkpointLocation", warehouse.output / f"_streams/{job}")
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer.trigger(**trigger).start().awaitTermination()
