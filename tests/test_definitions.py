"""Verify that every job with an exact result matches its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from starloom.catalog import JOBS, MODELS, STREAMS
from starloom.jobs.merges import land_source_orders
from tests.builders import write_dirty_tables
from tests.comparing import assert_matches_reference
from tests.plans import assert_scalable, each_step

# Approximate jobs, models and utility jobs that only move, truncate or query tables are tested separately.
_UTILITY_JOBS = {
    "import_table",
    "export_table",
    "rewrite_table",
    "reset_datamart",
    "run_sql",
    "release_waiting_orders",
}
JOBS_WITH_REFERENCE = [
    name
    for name, job in JOBS.items()
    if not (name in _UTILITY_JOBS or job in MODELS or name.startswith("approx_"))
]


def check(spark, job, tables: str, kind: str) -> None:
    stream_options = {"files_per_batch": 1} if job in STREAMS else {}
    result_df = job(spark, tables, **stream_options)
    assert_scalable(result_df)
    row_count = assert_matches_reference(job, result_df, tables)
    assert row_count > 0 or not kind.startswith(
        "messy"
    ), "the messy tables should give every job something to find"


@pytest.fixture(scope="module")
def checks(request, spark, sample_dir, messy, empty, tmp_path_factory):
    """Run the selected checks concurrently, since each is too small to saturate the available cores."""
    input_dirs = {"sample": str(sample_dir / "sf0.001"), "messy": messy, "empty": empty}
    input_dirs["messy again"] = write_dirty_tables(
        tmp_path_factory.mktemp("messy"), seed=2, files=2
    )
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with each_step(assert_scalable), ThreadPoolExecutor(4) as pool:
        yield {
            (name, kind): pool.submit(check, spark, JOBS[name], input_dirs[kind], kind)
            for name, kind in map(itemgetter("name", "kind"), selected_params)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("kind", ["sample", "messy", "messy again", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE)
def test_result_matches_reference_and_plans_are_scalable(checks, name, kind):
    checks[name, kind].result()


def test_reference_comparison_detects_missing_or_duplicate_rows(spark, messy, output):
    landed_df = land_source_orders(spark, messy, output)
    for corrupted_df in (landed_df.offset(1), landed_df.union(landed_df.limit(1))):
        with pytest.raises(AssertionError):
            assert_matches_reference(land_source_orders, corrupted_df, messy)
