from datetime import date

import pytest

from starloom.jobs.transfer import export_table, import_table
from starloom.sources.readers import SchemaMismatchError
from starloom.sources.tables import LOAD_DATES
from starloom.sources.warehouse import Warehouse
from tests.comparing import rows_of


@pytest.mark.parametrize("data_format", ["csv", "json", "orc", "parquet"])
@pytest.mark.parametrize("table", ["source_orders", "f_order"])
def test_export_import_round_trip_preserves_rows(
    spark, messy, empty, tmp_path, output, table, data_format
):
    transfer_kwargs = {
        "table": table,
        "data_format": data_format,
        "options": {"path": str(tmp_path / "exported")},
    }
    exported_df = export_table(spark, messy, output, **transfer_kwargs)
    assert rows_of(import_table(spark, empty, output, **transfer_kwargs)) == rows_of(
        exported_df
    )


def test_export_does_not_overwrite_existing_path(spark, messy, tmp_path, output):
    (tmp_path / "precious.txt").write_text("keep me")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_table(
            spark,
            messy,
            output,
            table="load_dates",
            data_format="csv",
            options={"path": str(tmp_path)},
        )
    assert (tmp_path / "precious.txt").exists()


def test_invalid_import_leaves_table_unchanged(spark, empty, tmp_path, output):
    def import_csv(content: str):
        path = tmp_path / "dump.csv"
        path.write_text(content)
        return import_table(
            spark,
            empty,
            output,
            table="load_dates",
            data_format="csv",
            options={"path": str(path)},
        )

    import_csv("note,load_dttm,id\nextra columns are ignored,2024-01-02,7\n")
    # These CSV inputs are intentionally invalid.
    with pytest.raises(SchemaMismatchError, match="no column load_dttm"):
        import_csv("id\n8\n")
    with pytest.raises(
        Exception, match="load_dates.load_dttm should be date but holds soon"
    ):
        import_csv("id,load_dttm\n8,soon\n")
    assert rows_of(Warehouse(spark, empty, output).read(LOAD_DATES)) == [
        (7, date(2024, 1, 2))
    ]
