"""Verify that operators return the same rows when executors and their shuffle output are lost mid-query."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from starloom.llm import queries
from tests.comparing import rows_of

QUERIES = [
    queries.archived_pages,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.document_shards,
    queries.duplicate_documents,
    queries.duplicate_embeddings,
    queries.packed_pieces,
    queries.quality_scores,
]


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_jobs: int = 3) -> Iterator[None]:
    """Periodically unregister all shuffle output. Recomputation starts no new job, so the query still terminates."""
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    scheduler = jvm_context.dagScheduler()
    output_tracker = jvm_context.env().mapOutputTracker()
    executor_id = jvm_context.env().executorId()

    def inject_shuffle_loss() -> int:
        loss_count = 0
        last_job_count = scheduler.numTotalJobs()
        while not stop_event.wait(0.01):
            if (job_count := scheduler.numTotalJobs()) >= last_job_count + every_jobs:
                output_tracker.removeOutputsOnExecutor(executor_id)
                loss_count = loss_count + 1
                last_job_count = job_count
        return loss_count

    with ThreadPoolExecutor(1) as pool:
        loss_count_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert loss_count_future.result() > 0


@pytest.mark.parametrize("query", QUERIES)
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    input_dir = str(sample_dir / "sf0.001")
    expected = rows_of(query(spark, input_dir))
    with losing_shuffle_output(spark):
        assert rows_of(query(spark, input_dir)) == expected != []
