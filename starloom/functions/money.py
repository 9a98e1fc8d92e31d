"""Monetary expressions. All use exact decimals, round half away from zero, and ignore null prices."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

MONEY = "decimal(25,2)"

# The platform's share of customer spend.
COMMISSION_RATE = Decimal("0.1")


def money_or_zero(amount: Column | str) -> Column:
    return coalesce(amount, lit(0)).cast(MONEY)


def total(amount: Column | str = "product_price") -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def commission(amount: Column) -> Column:
    return (amount * lit(COMMISSION_RATE)).cast(MONEY)


def mean_price(total_amount: Column | str, order_count: Column | str) -> Column:
    """Divide the total by the order count. ``avg`` would round to six decimals first, which can be off by a cent."""
    return try_divide(total_amount, order_count).cast("decimal(15,2)")
