"""Test the table state that load jobs persist, in addition to the rows they return."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from starloom.jobs import loading
from starloom.jobs.maintenance import (
    compact_repeated_orders,
    consolidate_duplicate_members,
    rewrite_table,
)
from starloom.jobs.merges import (
    merge_craftsmen,
    merge_customers,
    merge_orders,
    merge_orders_null_safe,
    merge_products,
    unresolved_source_orders,
)
from starloom.jobs.onboarding import onboard_changes, onboard_source
from starloom.sources.tables import (
    D_CRAFTSMAN,
    D_CUSTOMER,
    D_PRODUCT,
    F_ORDER,
    STAR_TABLES,
)
from starloom.sources.warehouse import Warehouse
from tests.builders import (
    OLD,
    RUN_TIME,
    customer,
    make_order,
    product,
    make_minimal_star,
    make_source_order,
    write_tables,
)
from tests.comparing import assert_matches_reference, rows_of
from tests.stopping import Stopped, stopped_at

NEXT_DAY = RUN_TIME + timedelta(days=1)
OPEN_ORDER_FIELDS = {"order_completion_date": None, "order_status": "created"}


def test_interrupted_load_commits_nothing_and_retry_completes(spark, messy, output):
    with stopped_at(loading, "merge_staged_orders"), pytest.raises(Stopped):
        onboard_source(spark, messy, output, RUN_TIME)
    for table in STAR_TABLES:
        assert rows_of(Warehouse(spark, messy, output).read(table)) == rows_of(
            Warehouse(spark, messy).read(table)
        )

    onboard_source(spark, messy, output, RUN_TIME)
    warehouse = Warehouse(spark, messy, output, RUN_TIME)
    for merge, table in (
        (merge_customers, D_CUSTOMER),
        (merge_craftsmen, D_CRAFTSMAN),
        (merge_products, D_PRODUCT),
    ):
        assert_matches_reference(
            merge, loading.read_with_actions(warehouse, table), messy
        )
    quarantined = warehouse.read(loading.QUARANTINED_ORDERS).drop("job", "load_dttm")
    assert_matches_reference(unresolved_source_orders, quarantined, messy)
    assert_matches_reference(
        onboard_source, onboard_source(spark, messy, output, RUN_TIME), messy
    )


def test_load_records_source_conflicts_and_staged_order_count(spark, tmp_path, output):
    conflicting_customer = customer(1, customer_id=2, customer_address="2 New Road")
    source = {
        "source_customers": [customer(1), customer(1), conflicting_customer],
        "source_orders": [make_source_order()] * 3,
    }
    tables = write_tables(tmp_path, **make_minimal_star(**source))
    onboard_source(spark, tables, output, RUN_TIME)
    warehouse = Warehouse(spark, tables, output)
    conflicts = rows_of(
        warehouse.read(loading.SOURCE_CONFLICTS),
        "dimension",
        "key_name",
        "source_versions",
    )
    assert conflicts == [("customer", "customer 1", 2)]
    assert rows_of(warehouse.read(D_CUSTOMER), "customer_id", "customer_address") == [
        (1, "2 New Road")
    ]
    assert warehouse.last_run("onboard_source").written["stage_orders"] == {"rows": 1}


def test_price_change_inserts_new_product_and_preserves_historical_prices(
    spark, tmp_path, output
):
    source = {
        "source_customers": [customer(1)],
        "source_orders": [make_source_order(product_price=Decimal("12.00"))],
    }
    facts = [
        make_order(1),
        *(make_order(orphan_id, product_id=orphan_id) for orphan_id in range(2, 300)),
    ]
    loaded = onboard_source(
        spark,
        write_tables(tmp_path, **make_minimal_star(f_order=facts, **source)),
        output,
    )
    order_prices = rows_of(
        loaded.where("product_price IS NOT NULL"), "previous_order_id", "product_price"
    )
    assert order_prices == [(None, Decimal("12.00")), (1, Decimal("10.00"))]


@pytest.mark.parametrize(
    ("merge", "rows"), [(merge_orders, 2), (merge_orders_null_safe, 1)]
)
def test_reloading_open_order_duplicates_it_unless_merge_is_null_safe(
    spark, tmp_path, output, merge, rows
):
    source = {
        "source_customers": [customer(1)],
        "source_orders": [make_source_order(**OPEN_ORDER_FIELDS)],
    }
    tables = write_tables(tmp_path, **make_minimal_star(**source))
    merge(spark, tables, output, RUN_TIME)
    assert (
        merge(spark, tables, output, NEXT_DAY).select("order_id").distinct().count()
        == rows
    )


def test_orders_with_missing_dimension_members_are_quarantined(spark, tmp_path, output):
    orders = [
        make_source_order(customer_id=2),
        make_source_order(craftsman_name="new"),
        make_source_order(product_name="new"),
    ] * 2
    source = {
        "source_customers": [customer(1), customer(2)],
        "source_orders": [*orders, make_source_order()],
    }
    tables = write_tables(tmp_path, **make_minimal_star(**source))
    assert merge_orders_null_safe(spark, tables, output).count() == 1
    quarantined = Warehouse(spark, tables, output).read(loading.QUARANTINED_ORDERS)
    reasons = [
        f"{dimension}_not_in_warehouse"
        for dimension in ("craftsman", "customer", "product")
    ]
    assert rows_of(quarantined, "reason", "copies") == [
        (reason, 2) for reason in reasons
    ]


def test_merge_rewrites_only_month_partitions_present_in_source(
    spark, tmp_path, output
):
    facts = [
        make_order(1),
        make_order(2, order_created_date=date(2022, 1, 1)),
        make_order(3, order_created_date=None),
    ]
    source = {
        "source_customers": [customer(1)],
        "source_orders": [make_source_order(), make_source_order(**facts[2])],
    }
    tables = write_tables(tmp_path, **make_minimal_star(f_order=facts, **source))
    files_before = set(
        rewrite_table(spark, tables, output, table="f_order").inputFiles()
    )
    merged = merge_orders_null_safe(spark, tables, output)
    assert rows_of(merged, "order_id", "action") == [
        (1, "updated"),
        (2, "kept"),
        (3, "updated"),
    ]
    (unchanged_file,) = files_before & set(merged.inputFiles())
    assert "month=2022-01" in unchanged_file


def test_load_timestamp_is_updated_only_for_changed_rows(spark, tmp_path, output):
    source = {
        "source_customers": [
            customer(1),
            customer(2, customer_address=None),
            customer(3, customer_email=None),
        ],
        "source_orders": [make_source_order(), make_source_order(**OPEN_ORDER_FIELDS)],
    }
    tables = write_tables(
        tmp_path,
        **make_minimal_star(
            d_customer=[customer(1), customer(2)], f_order=[make_order(1)], **source
        ),
    )
    onboard_changes(spark, tables, output, RUN_TIME)
    warehouse = Warehouse(spark, tables, output)
    assert rows_of(warehouse.read(D_CUSTOMER), "customer_id", "load_dttm") == [
        (1, OLD),
        (2, RUN_TIME),
    ]
    facts = rows_of(warehouse.read(F_ORDER), "order_status", "load_dttm")
    assert facts == [("created", RUN_TIME), ("done", OLD)]
    assert rows_of(warehouse.read(loading.QUARANTINED_MEMBERS), "key_name") == [
        ("customer 3",)
    ]


def test_compaction_keeps_latest_load_timestamp_and_prevents_id_reuse(
    spark, tmp_path, output
):
    latest_load_time = datetime(2024, 7, 1)
    tables = write_tables(
        tmp_path,
        f_order=[
            make_order(1, **OPEN_ORDER_FIELDS),
            make_order(7, **OPEN_ORDER_FIELDS, load_dttm=latest_load_time),
        ],
    )
    compact_repeated_orders(spark, tables, output)
    assert rows_of(
        compact_repeated_orders(spark, tables, output),
        "order_id",
        "load_dttm",
        "copies",
    ) == [(1, latest_load_time, 1)]
    with Warehouse(spark, tables, output).transaction("next load", 1) as tx:
        assert tx.last_id(F_ORDER) == 7


def test_consolidation_removes_duplicates_and_timestamps_remapped_orders(
    spark, tmp_path, output
):
    products = [
        product(1),
        product(1, product_id=2),
        product(3, price=None),
        product(3, price=None, product_id=4),
    ]
    facts = [
        make_order(product_id, product_id=product_id) for product_id in (1, 2, 4, 9)
    ]
    tables = write_tables(
        tmp_path, **make_minimal_star(d_product=products, f_order=facts)
    )
    consolidate_duplicate_members(spark, tables, output, RUN_TIME)
    warehouse = Warehouse(spark, tables, output)
    assert rows_of(warehouse.read(D_PRODUCT), "product_id") == [(1,), (3,), (4,)]
    stored_orders = rows_of(
        warehouse.read(F_ORDER), "order_id", "product_id", "load_dttm"
    )
    assert stored_orders == [(1, 1, OLD), (2, 1, RUN_TIME), (4, 4, OLD), (9, 9, OLD)]
    assert consolidate_duplicate_members(spark, tables, output, NEXT_DAY).isEmpty()
