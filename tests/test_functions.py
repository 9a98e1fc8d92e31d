from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from starloom.functions.calendar import periods_between, timestamp_literal
from starloom.functions.money import MONEY, commission, mean_price
from starloom.functions.text import lower_ascii


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize(
    ("amount", "share"), [("0.04", "0.00"), ("0.25", "0.03"), ("-0.25", "-0.03")]
)
def test_commission_rounds_half_away_from_zero(spark, amount, share):
    assert evaluate_column(spark, commission(lit(amount).cast(MONEY))) == Decimal(share)


def test_mean_price_avoids_double_rounding(spark):
    amount = lit("5000.00").cast(MONEY)
    means = [
        evaluate_column(spark, mean_price(amount, lit(count).cast("bigint")))
        for count in (1_000_000, 1_000_001, 0)
    ]
    assert means == [Decimal("0.01"), Decimal("0.00"), None]


def test_timestamp_literal_preserves_time_in_dst_gap(spark, settings):
    settings({"spark.sql.session.timeZone": "Europe/Berlin"})
    assert evaluate_column(
        spark, timestamp_literal(datetime(2024, 3, 31, 2, 30))
    ) == datetime(2024, 3, 31, 2, 30)


def test_periods_between_crosses_year_boundary():
    assert periods_between("2023-11", "2024-02") == [
        "2023-11",
        "2023-12",
        "2024-01",
        "2024-02",
    ]


def test_lower_ascii_leaves_non_ascii_unchanged(spark):
    assert evaluate_column(spark, lower_ascii(lit("ÉVA Ж"))) == "Éva Ж"
