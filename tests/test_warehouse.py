from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from starloom.functions.calendar import utc_now
from starloom.session import configure, measured, make_unique_path, get_shared_folder
from starloom.sources import transaction
from starloom.sources.commits import ConcurrentCommitError
from starloom.sources.readers import SchemaMismatchError
from starloom.sources.tables import D_CUSTOMER, F_ORDER, SOURCE_CUSTOMERS, Table
from starloom.sources.warehouse import TRIAL_RUN_TIME, Warehouse
from tests.builders import customer, make_order, write_file, write_tables
from tests.comparing import rows_of

NOTES = Table(
    "notes",
    {"id": "bigint", "period": "string", "text": "string"},
    key=("id",),
    month="period",
)
OTHER_NOTES = Table("other_notes", NOTES.columns)


@pytest.fixture
def notes(spark):
    def make_notes_df(*rows):
        values = ", ".join(repr(row).replace("None", "NULL") for row in rows)
        return spark.sql(f"SELECT * FROM VALUES {values} AS t(id, period, text)")

    return make_notes_df


@pytest.fixture
def warehouse(spark, empty, output):
    return Warehouse(spark, empty, output)


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.inputs.path, warehouse.output.path)


def test_transaction_commits_writes_atomically_on_exit(warehouse, notes):
    with warehouse.transaction("job", 1) as tx:
        tx.replace(NOTES, notes((1, "2024-01", "a")))
        tx.replace(OTHER_NOTES, tx.read(NOTES))
        assert rows_of(tx.read(OTHER_NOTES)) == [(1, "2024-01", "a")]
        assert not reopen_warehouse(warehouse).exists(NOTES)
    assert rows_of(reopen_warehouse(warehouse).read(NOTES)) == rows_of(
        reopen_warehouse(warehouse).read(OTHER_NOTES)
    )
    assert reopen_warehouse(warehouse).last_run("job").written == {
        "notes": {"rows": 1},
        "other_notes": {"rows": 1},
    }


def test_failed_write_rolls_back_transaction(warehouse, notes):
    warehouse.store(NOTES, notes((1, "2024-01", "old")))
    with pytest.raises(Exception, match="disk on fire"), warehouse.transaction(
        "job", 1
    ) as tx:
        tx.replace(NOTES, notes((1, "2024-01", "new")))
        tx.replace(
            OTHER_NOTES,
            tx.read(NOTES).selectExpr(
                "id", "period", "raise_error('disk on fire') AS text"
            ),
        )
    assert rows_of(reopen_warehouse(warehouse).read(NOTES), "text") == [("old",)]
    assert reopen_warehouse(warehouse).is_due("job", 1)


def test_reader_keeps_snapshot_after_overwrite(warehouse, notes):
    old_df = warehouse.store(NOTES, notes((1, "2024-01", "old")))
    warehouse.store(NOTES, notes((1, "2024-01", "new")))
    assert rows_of(old_df, "text") == [("old",)]


def test_concurrent_commit_is_rejected_and_can_be_retried(warehouse, notes):
    second_writer = reopen_warehouse(warehouse)
    warehouse.store(NOTES, notes((1, "2024-01", "first")))
    with pytest.raises(ConcurrentCommitError):
        second_writer.store(OTHER_NOTES, notes((1, "2024-01", "second")))
    second_writer.start_run(utc_now())
    second_writer.store(OTHER_NOTES, notes((1, "2024-01", "second")))
    assert rows_of(reopen_warehouse(warehouse).read(NOTES), "text") == [("first",)]


def test_job_runs_once_per_run_time_and_rejects_earlier_times(warehouse):
    first_time = datetime(2024, 1, 2)
    second_time = datetime(2024, 1, 2, 0, 0, 0, 1)
    executed_times = []
    for run_time in (first_time, first_time, second_time):
        warehouse.start_run(run_time)
        warehouse.run_once("job", lambda tx: executed_times.append(tx.run_time))
    assert executed_times == [first_time, second_time]
    warehouse.start_run(first_time)
    with pytest.raises(ValueError, match="already run"):
        warehouse.is_due("job")


def test_only_trial_run_defaults_to_fixed_run_time(spark, empty, output):
    assert utc_now() <= Warehouse(spark, empty, output).run_time <= utc_now()
    assert Warehouse(spark, empty).run_time == TRIAL_RUN_TIME


def test_month_partition_is_read_and_replaced_independently(warehouse, notes):
    warehouse.store(
        NOTES, notes((1, "2024-01", "a"), (2, "2024-02", "b"), (3, None, "c"))
    )
    untouched_files = warehouse.read(NOTES, ["2024-01", "undated"]).inputFiles()
    assert len(untouched_files) == 2
    with warehouse.transaction("job", 1) as tx:
        tx.replace(NOTES, notes((4, "2024-02", "d")), ["2024-02"])
    assert rows_of(warehouse.read(NOTES), "text") == [("a",), ("c",), ("d",)]
    assert set(untouched_files) < set(warehouse.read(NOTES).inputFiles())


def test_partition_overwrite_handles_rows_moved_by_upsert(warehouse, notes):
    warehouse.store(NOTES, notes((1, "2024-01", "a"), (2, "2024-02", "b")))
    with warehouse.transaction("job", 1) as tx:
        tx.upsert(NOTES, notes((1, "2024-02", "moved in"), (2, "2024-01", "moved out")))
    assert rows_of(warehouse.read(NOTES, ["2024-01"]), "text") == [("moved out",)]
    with warehouse.transaction("job", 2) as tx:
        tx.replace(NOTES, notes((3, "2024-02", "c")), ["2024-02"])
    assert rows_of(warehouse.read(NOTES)) == [
        (2, "2024-01", "moved out"),
        (3, "2024-02", "c"),
    ]


def test_partition_overwrite_of_patched_table_keeps_other_partition_files(
    warehouse, notes
):
    warehouse.store(
        NOTES, notes((1, "2024-01", "a"), (2, "2024-02", "b"), (3, "2024-02", "c"))
    )
    untouched_files = warehouse.read(NOTES, ["2024-01"]).inputFiles()
    with warehouse.transaction("job", 1) as tx:
        tx.upsert(NOTES, notes((4, "2024-02", "d"), (5, "2024-03", "e")))
    with warehouse.transaction("job", 2) as tx:
        tx.replace(NOTES, notes((2, "2024-02", "f")), ["2024-02"])
    assert rows_of(warehouse.read(NOTES), "id", "text") == [
        (1, "a"),
        (2, "f"),
        (5, "e"),
    ]
    assert set(untouched_files) < set(warehouse.read(NOTES).inputFiles())


def test_patches_are_compacted_without_rewriting_large_base(
    spark, warehouse, notes, monkeypatch
):
    monkeypatch.setattr(transaction, "MAX_SMALL_WRITES", 2)
    base_df = warehouse.store(
        NOTES,
        spark.range(5000).selectExpr(
            "id", "'2024-01' AS period", "md5(string(id)) AS text"
        ),
    )
    for batch_id in range(1, 6):
        with warehouse.transaction("job", batch_id) as tx:
            tx.upsert(
                NOTES,
                notes((0, "2024-01", f"v{batch_id}")),
                removed=notes((batch_id, None, None)),
            )
    assert rows_of(warehouse.read(NOTES).where("id < 6"), "id", "text") == [(0, "v5")]
    assert set(base_df.inputFiles()) < set(warehouse.read(NOTES).inputFiles())
    assert len(warehouse.commit.layouts[NOTES.name].patches) == 2


def test_compaction_aggregates_sum_columns(spark, warehouse, monkeypatch):
    monkeypatch.setattr(transaction, "MAX_SMALL_WRITES", 2)
    counts_table = Table(
        "tallies", {"id": "bigint", "count": "bigint"}, sums=("count",)
    )
    for batch_id in range(1, 9):
        with warehouse.transaction("job", batch_id) as tx:
            tx.append(counts_table, spark.sql("SELECT 1 AS id, 1 AS count"))
    counts = [count for _, count in rows_of(warehouse.read(counts_table))]
    assert sum(counts) == 8 and len(counts) <= 3


def test_intermediate_data_is_deleted_when_its_transaction_ends(spark, warehouse):
    outside_tx_df = measured(spark.range(1))
    with warehouse.transaction("job", 1):
        inside_tx_df = measured(spark.range(1))
    files_exist = [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (outside_tx_df, inside_tx_df)
    ]
    assert files_exist == [True, False]


def test_small_write_compaction_preserves_rows(warehouse, notes, monkeypatch):
    monkeypatch.setattr(transaction, "MAX_SMALL_WRITES", 2)
    for batch_id in range(1, 8):
        with warehouse.transaction("job", batch_id) as tx:
            tx.upsert(
                NOTES,
                notes(
                    (0, "2024-01", f"v{batch_id}"), (batch_id, "2024-01", "once")
                ).coalesce(1),
            )
            tx.append(OTHER_NOTES, notes((batch_id, "2024-01", "once")))
            assert rows_of(tx.written(NOTES), "id") == [(0,), (batch_id,)]
            assert rows_of(tx.written(OTHER_NOTES), "id") == [(batch_id,)]
    inserted_rows = [(batch_id, "once") for batch_id in range(1, 8)]
    assert rows_of(warehouse.read(NOTES), "id", "text") == [(0, "v7"), *inserted_rows]
    assert rows_of(warehouse.read(OTHER_NOTES), "id", "text") == inserted_rows
    for table in (NOTES, OTHER_NOTES):
        assert (
            len(
                {
                    Path(file_path).parent
                    for file_path in warehouse.read(table).inputFiles()
                }
            )
            <= 3
        )


def test_time_travel_reads_snapshot_before_job(warehouse, notes):
    warehouse.store(NOTES, notes((1, "2024-01", "a")))
    for batch_id in (2, 3):
        with warehouse.transaction("job", batch_id) as tx:
            tx.append(NOTES, notes((batch_id, "2024-01", "b")))
    assert rows_of(warehouse.before("job").read(NOTES), "id") == [(1,)]


def test_only_superseded_folders_are_listed_as_unused(warehouse, notes, output):
    old_df = warehouse.store(NOTES, notes((1, "2024-01", "a")))
    warehouse.store(NOTES, notes((1, "2024-01", "b")))
    with warehouse.transaction("job", 1) as tx:
        tx.upsert(NOTES, notes((1, "2024-01", "c")))
    Path(output, "notes", "kept-by-hand").mkdir()
    (unused_folder,) = warehouse.unused_folders()
    assert unused_folder in old_df.inputFiles()[0]


def test_last_id_includes_ids_referenced_only_by_other_tables(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path, d_customer=[customer(5)], f_order=[make_order(1, customer_id=9)]
    )
    with Warehouse(spark, input_dir, output).transaction("job", 1) as tx:
        assert (tx.last_id(D_CUSTOMER), tx.last_id(F_ORDER)) == (9, 1)


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"customer_id": "bigint"}, "customer_name should be string but is missing"),
        (
            SOURCE_CUSTOMERS.columns | {"customer_id": "date"},
            "customer_id should be bigint but is date",
        ),
    ],
)
def test_input_must_match_declared_schema(spark, tmp_path, columns, complaint):
    write_file(tmp_path / SOURCE_CUSTOMERS.file_name, Table("wrong", columns), [])
    with pytest.raises(SchemaMismatchError, match=complaint):
        Warehouse(spark, str(tmp_path)).read(SOURCE_CUSTOMERS)


def test_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="f_order"):
        Warehouse(spark, str(tmp_path)).read(F_ORDER)


def fake_session(master: str, settings: dict):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert make_unique_path(configured_session, "output").startswith(
        "hdfs:///shared/starloom-output-"
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(fake_session(master, {}))


def test_configure_preserves_user_settings(spark, settings):
    settings({"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "7"})
    assert (
        configure(spark).conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor")
        == "7"
    )
