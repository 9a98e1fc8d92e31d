"""Table definitions for the external source, the star schema and the datamart."""

from collections.abc import Iterable
from dataclasses import dataclass, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage settings.

    ``key`` is the primary key. ``month`` is the SQL expression for the ``yyyy-MM`` partition value, which
    lets a single month be read or overwritten. Files are sorted by the ``cluster`` column, so that a filter
    on it skips most Parquet pages. ``sums`` are additive measures: rows that differ only in these may be
    aggregated. Rows are sorted by the ``repetitive`` columns to improve compression during the write.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    month: str | None = None
    optional: tuple[str, ...] = ()
    cluster: str | None = None
    sums: tuple[str, ...] = ()
    repetitive: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{name} {dtype}" for name, dtype in self.columns.items())

    def plus(self, **columns: str) -> "Table":
        """Return a copy with additional ``optional`` columns, which are read as null from files that lack them."""
        return replace(
            self, columns=self.columns | columns, optional=(*self.optional, *columns)
        )


BY_CREATION_MONTH = "date_format(order_created_date, 'yyyy-MM')"
BY_REPORT_PERIOD = "report_period"

CUSTOMER_COLUMNS = {
    "customer_name": "string",
    "customer_address": "string",
    "customer_birthday": "date",
    "customer_email": "string",
}
CRAFTSMAN_COLUMNS = {
    "craftsman_name": "string",
    "craftsman_address": "string",
    "craftsman_birthday": "date",
    "craftsman_email": "string",
}
PRODUCT_COLUMNS = {
    "product_name": "string",
    "product_description": "string",
    "product_type": "string",
    "product_price": "decimal(15,2)",
}
ORDER_LIFECYCLE_COLUMNS = {
    "order_created_date": "date",
    "order_completion_date": "date",
    "order_status": "string",
}
DIMENSION_ID_COLUMNS = {
    "product_id": "bigint",
    "craftsman_id": "bigint",
    "customer_id": "bigint",
}
LOAD_TIME_COLUMNS = {"load_dttm": "timestamp_ntz"}

# The fact table's merge key. It includes the status, so each status of an order is a separate row.
FACT_KEY = (*DIMENSION_ID_COLUMNS, *ORDER_LIFECYCLE_COLUMNS)
# Identifies an order across all of its status rows.
ORDER_KEY = (*DIMENSION_ID_COLUMNS, "order_created_date")

SOURCE_ORDERS = Table(
    "source_orders",
    {
        **CRAFTSMAN_COLUMNS,
        **PRODUCT_COLUMNS,
        "customer_id": "bigint",
        **ORDER_LIFECYCLE_COLUMNS,
    },
)
SOURCE_CUSTOMERS = Table(
    "source_customers", {"customer_id": "bigint", **CUSTOMER_COLUMNS}
)

D_CUSTOMER = Table(
    "d_customer",
    {"customer_id": "bigint", **CUSTOMER_COLUMNS, **LOAD_TIME_COLUMNS},
    key=("customer_id",),
)
D_CRAFTSMAN = Table(
    "d_craftsman",
    {"craftsman_id": "bigint", **CRAFTSMAN_COLUMNS, **LOAD_TIME_COLUMNS},
    key=("craftsman_id",),
)
D_PRODUCT = Table(
    "d_product",
    {"product_id": "bigint", **PRODUCT_COLUMNS, **LOAD_TIME_COLUMNS},
    key=("product_id",),
)
F_ORDER = Table(
    "f_order",
    {
        "order_id": "bigint",
        **DIMENSION_ID_COLUMNS,
        **ORDER_LIFECYCLE_COLUMNS,
        **LOAD_TIME_COLUMNS,
    },
    key=("order_id",),
    month=BY_CREATION_MONTH,
    cluster="customer_id",
    repetitive=(*ORDER_LIFECYCLE_COLUMNS, *LOAD_TIME_COLUMNS, "product_id"),
)
STAR_TABLES = (D_CUSTOMER, D_CRAFTSMAN, D_PRODUCT, F_ORDER)

REPORT_COLUMNS = {
    "customer_id": "bigint",
    **CUSTOMER_COLUMNS,
    "customer_money": "decimal(15,2)",
    "platform_money": "decimal(10,2)",
    "count_order": "bigint",
    "avg_price_order": "decimal(10,2)",
    "median_time_order_completed": "decimal(10,1)",
    "top_product_category": "string",
    "top_craftsman_id": "bigint",
    "count_order_created": "bigint",
    "count_order_in_progress": "bigint",
    "count_order_delivery": "bigint",
    "count_order_done": "bigint",
    "count_order_not_done": "bigint",
    "report_period": "string",
}
# Unpublished reports use wider decimals to hold values that the datamart will reject.
DRAFT_REPORT_COLUMNS = REPORT_COLUMNS | {
    "customer_money": "decimal(25,2)",
    "platform_money": "decimal(25,2)",
    "avg_price_order": "decimal(15,2)",
}

DATAMART = Table(
    "customer_report_datamart",
    {"id": "bigint", **REPORT_COLUMNS},
    key=("id",),
    month=BY_REPORT_PERIOD,
    cluster="customer_id",
)
LOAD_DATES = Table("load_dates", {"id": "bigint", "load_dttm": "date"}, key=("id",))

INPUT_TABLES = (SOURCE_ORDERS, SOURCE_CUSTOMERS, *STAR_TABLES, DATAMART, LOAD_DATES)

NOT_NULL = {
    **{
        table.name: (*table.key, *LOAD_TIME_COLUMNS)
        for table in (D_CUSTOMER, D_CRAFTSMAN, D_PRODUCT, LOAD_DATES)
    },
    F_ORDER.name: (*F_ORDER.key, *DIMENSION_ID_COLUMNS, *LOAD_TIME_COLUMNS),
    DATAMART.name: tuple(
        name for name in DATAMART.columns if name != "median_time_order_completed"
    ),
}

# The foreign keys that reference each table. They are not enforced, so they may contain orphaned ids.
FOREIGN_KEYS = {
    D_CUSTOMER.name: [(F_ORDER, "customer_id"), (DATAMART, "customer_id")],
    D_CRAFTSMAN.name: [(F_ORDER, "craftsman_id"), (DATAMART, "top_craftsman_id")],
    D_PRODUCT.name: [(F_ORDER, "product_id")],
}


def get_table_by_name(name: str, tables: Iterable[Table]) -> Table:
    tables_by_name = {table.name: table for table in tables}
    if name not in tables_by_name:
        raise ValueError(f"{name} is none of {', '.join(sorted(tables_by_name))}")
    return tables_by_name[name]
