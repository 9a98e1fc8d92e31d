"""Builders for small input tables. All people, addresses and products are synthetic test data."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.tables import (
    CRAFTSMAN_COLUMNS,
    CUSTOMER_COLUMNS,
    INPUT_TABLES,
    PRODUCT_COLUMNS,
    ORDER_LIFECYCLE_COLUMNS,
    Table,
)

WATERMARK = date(2024, 6, 24)
RUN_TIME = datetime(2024, 7, 8, 3)
OLD = datetime(2024, 1, 5, 2)
AT_WATERMARK = datetime(2024, 6, 24)
FRESH = datetime(2024, 6, 26, 2)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(15,2)": pa.decimal128(15, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,1)": pa.decimal128(10, 1),
}


def write_file(path: Path, table: Table, rows: list[dict]) -> None:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **rows: list[dict]) -> str:
    """Write all input tables. Tables not passed in ``rows`` are written empty."""
    for table in INPUT_TABLES:
        write_file(
            data_dir / table.file_name / "0.parquet", table, rows.pop(table.name, [])
        )
    assert not rows, f"unknown tables: {list(rows)}"
    return str(data_dir)


def _make_person(role: str, number: int) -> dict:
    return {
        f"{role}_id": number,
        f"{role}_name": f"{role} {number}",
        f"{role}_address": f"{number} Loom Lane",
        f"{role}_birthday": date(1980, 1, 1),
        f"{role}_email": f"{role}{number}@mail.test",
        "load_dttm": OLD,
    }


def customer(number: int, **values) -> dict:
    return _make_person("customer", number) | values


def make_craftsman(number: int, **values) -> dict:
    return _make_person("craftsman", number) | values


def product(number: int, price: str | None = "10.00", **values) -> dict:
    return {
        "product_id": number,
        "product_name": f"product {number}",
        "product_description": "made by hand",
        "product_type": "toys",
        "product_price": price and Decimal(price),
        "load_dttm": OLD,
    } | values


def make_order(number: int, **values) -> dict:
    return {
        "order_id": number,
        "product_id": 1,
        "craftsman_id": 1,
        "customer_id": 1,
        "order_created_date": date(2023, 11, 3),
        "order_completion_date": date(2023, 11, 8),
        "order_status": "done",
        "load_dttm": OLD,
    } | values


def make_source_order(**values) -> dict:
    """Return the source row corresponding to ``make_order(1)``."""
    return make_craftsman(1) | product(1) | make_order(1) | values


def make_report(number: int, **values) -> dict:
    count_suffixes = ["", "_created", "_in_progress", "_delivery", "_done", "_not_done"]
    return {
        **customer(values.get("customer_id", 1)),
        **{f"count_order{suffix}": 1 for suffix in count_suffixes},
        "id": number,
        "customer_money": Decimal("99.00"),
        "platform_money": Decimal("9.90"),
        "avg_price_order": Decimal("99.00"),
        "median_time_order_completed": Decimal("9.0"),
        "top_product_category": "stale",
        "top_craftsman_id": 1,
        "report_period": "2023-11",
    } | values


def make_minimal_star(**rows: list[dict]) -> dict[str, list[dict]]:
    """Return one row per dimension and a load log that ends at ``WATERMARK``."""
    dimensions = {
        "d_customer": [customer(1)],
        "d_craftsman": [make_craftsman(1)],
        "d_product": [product(1)],
    }
    return dimensions | {"load_dates": [{"id": 1, "load_dttm": WATERMARK}]} | rows


class _DirtyDataGenerator:
    """Samples from small value pools to produce frequent ties, nulls, duplicate keys and orphaned foreign keys."""

    # The last two sort differently by code point and by UTF-16 code unit.
    TEXTS = ["a", "A", "a ", "", "\u00e9", "e\u0301", "b\n'\"", "\uff5e", "\U0001f9f6"]
    NAMES = [
        "Ada Loom",
        "ada loom",
        "Ada Loom ",
        "Adé Loom",
        "Bo Warp",
        "Bo Wrap",
        "Cy Weft",
        "\U0001f9f6 Weft",
        "",
    ]
    EMAILS = [
        *(f"box{number}@mail.test" for number in range(14)),
        "BOX1@mail.test",
        " box2@mail.test",
        "",
    ]
    TYPES = ["toys", "Toys", "toys ", "wool", "unknown", "", "～", "\U0001f9f6"]
    PRICES = [
        "0.00",
        "0.05",
        "-0.05",
        "0.15",
        "10.00",
        "10.01",
        "33.33",
        "-7.25",
        "120.45",
        "64.10",
        "5.55",
    ]
    HUGE_PRICES = ["99999999.99", "999999999.95", "-1999999999.00", "9999999999999.99"]
    STATUSES = [
        "created",
        "in progress",
        "delivery",
        "done",
        "done",
        "done",
        "Done",
        "done ",
        "",
        "cancelled",
    ]
    BIRTHDAYS = [
        date(1900, 1, 1),
        date(1975, 5, 5),
        date(1980, 2, 29),
        date(1999, 12, 31),
    ]
    DAYS = [
        date(2020, 12, 30),
        date(2023, 9, 30),
        date(2023, 10, 1),
        date(2023, 12, 31),
        date(2024, 1, 1),
    ]
    DAYS += [
        date(2024, 3, 31),
        date(2024, 5, 31),
        date(2024, 6, 1),
        date(2024, 6, 30),
        date(2024, 7, 2),
    ]
    OLD_LOADS = [
        datetime(1899, 12, 31),
        datetime(2022, 3, 1, 1),
        datetime(2023, 12, 25),
        OLD,
        AT_WATERMARK,
    ]
    NEW_LOADS = [
        AT_WATERMARK + timedelta(microseconds=1),
        FRESH,
        datetime(2024, 7, 8, 3),
        datetime(2025, 1, 1),
    ]

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, values, null_rate: float = 0.07):
        return None if self.random.random() < null_rate else self.random.choice(values)

    def load_time(self) -> dict:
        return {
            "load_dttm": self.random.choice(
                self.NEW_LOADS if self.random.random() < 0.08 else self.OLD_LOADS
            )
        }

    def person(self, columns: dict) -> dict:
        choices = (self.NAMES, self.TEXTS, self.BIRTHDAYS, self.EMAILS)
        return {name: self.pick(values) for name, values in zip(columns, choices)}

    def product(self) -> dict:
        price = self.pick(
            self.HUGE_PRICES if self.random.random() < 0.08 else self.PRICES
        )
        values = (
            self.pick(self.TEXTS[:3]),
            self.pick(self.TEXTS[3:6]),
            self.pick(self.TYPES, 0.2),
        )
        return dict(zip(PRODUCT_COLUMNS, (*values, price and Decimal(price))))

    def progress(self) -> dict:
        created_date = self.random.choice(self.DAYS)
        completion_date = created_date + timedelta(
            days=self.random.choice([-2, 0, 1, 2, 5, 30, 400])
        )
        return dict(
            zip(
                ORDER_LIFECYCLE_COLUMNS,
                (
                    self.pick([created_date]),
                    self.pick([completion_date], 0.3),
                    self.pick(self.STATUSES),
                ),
            )
        )

    def varied(self, row: dict, replacements: dict) -> dict:
        """Return ``row``, occasionally overriding one column with its value from ``replacements``."""
        column = self.random.choice(list(replacements))
        return (
            row | {column: replacements[column]} if self.random.random() < 0.4 else row
        )

    def table(self, id_column: str, size: int, make_row) -> list[dict]:
        """Generate rows with IDs 2, 4, 6 and so on. About a third are exact or near duplicates of an earlier row."""
        rows = []
        for number in range(1, size + 1):
            row = (
                self.varied(self.random.choice(rows), make_row())
                if rows and self.random.random() < 0.33
                else make_row()
            )
            rows.append(row | {id_column: 2 * number} | self.load_time())
        self.random.shuffle(rows)
        return rows

    def member_id(self, size: int) -> int:
        """Return a hot key, a random existing ID, or an orphaned ID just above the table's maximum."""
        choices = [
            2,
            2 * self.random.randint(1, size),
            2 * size + self.random.randint(1, 3),
        ]
        return self.random.choices(choices, weights=[20, 76, 4])[0]


def make_dirty_tables(seed: int) -> dict[str, list[dict]]:
    generator = _DirtyDataGenerator(seed)
    sizes = {"customer_id": 60, "craftsman_id": 12, "product_id": 40}
    customers = generator.table(
        "customer_id", sizes["customer_id"], lambda: generator.person(CUSTOMER_COLUMNS)
    )
    craftsmen = generator.table(
        "craftsman_id",
        sizes["craftsman_id"],
        lambda: generator.person(CRAFTSMAN_COLUMNS),
    )
    products = generator.table("product_id", sizes["product_id"], generator.product)
    facts = generator.table(
        "order_id",
        600,
        lambda: {name: generator.member_id(size) for name, size in sizes.items()}
        | generator.progress(),
    )

    source_customers = [
        generator.varied(row, generator.person(CUSTOMER_COLUMNS))
        for row in generator.random.choices(customers, k=90)
    ]
    source_customers += [
        row | {"customer_id": generator.pick(range(130), 0.2)}
        for row in source_customers[:15]
    ]
    craftsmen_by_id = {row["craftsman_id"]: row for row in craftsmen}
    products_by_id = {row["product_id"]: row for row in products}
    source_orders = [
        generator.varied(
            craftsmen_by_id.get(fact["craftsman_id"], {})
            | products_by_id.get(fact["product_id"], {})
            | fact,
            generator.person(CRAFTSMAN_COLUMNS)
            | generator.product()
            | generator.progress()
            | {"customer_id": generator.pick(range(130), 0.3)},
        )
        for fact in generator.random.choices(facts, k=500)
    ]
    periods = ["2023-09", "2023-10", "2023-12", "2024-06", "2024-07", "2024/6", ""]
    datamart = [
        make_report(
            3 * number,
            customer_id=generator.member_id(40),
            report_period=generator.pick(periods, 0),
        )
        for number in range(1, 60)
    ]
    load_dates = [
        date(2023, 12, 25),
        WATERMARK,
        date(2024, 1, 5),
        date(2024, 1, 6),
        date(2023, 12, 25),
    ]
    return {
        "source_orders": source_orders,
        "source_customers": source_customers,
        "d_customer": customers,
        "d_craftsman": craftsmen,
        "d_product": products,
        "f_order": facts,
        "customer_report_datamart": datamart,
        "load_dates": [
            {"id": 2 * number + 1, "load_dttm": load_date}
            for number, load_date in enumerate(load_dates)
        ],
    }


def write_dirty_tables(data_dir: Path, seed: int, files: int = 3) -> str:
    """Write the dirty tables, splitting each across several files so a stream can read them one at a time."""
    tables = make_dirty_tables(seed)
    for table in INPUT_TABLES:
        for part in range(files):
            write_file(
                data_dir / table.file_name / f"{part}.parquet",
                table,
                tables[table.name][part::files],
            )
    return str(data_dir)
