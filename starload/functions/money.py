"""Exact monetary arithmetic. Amounts use decimals; only ratios use doubles."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starload.functions.columns import ColumnOrName, as_column

PRICE = DecimalType(10, 2)
AMOUNT = DecimalType(38, 2)


def line_amount() -> Column:
    """Return an invoice line's unit price times its quantity, or null if either is null."""
    return (F.col("unit_price") * F.col("quantity")).cast(AMOUNT)


def amount_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to the full-precision `AMOUNT` type, replacing null with 0."""
    return F.coalesce(as_column(amount).cast(AMOUNT), F.lit(0).cast(AMOUNT))


def sum_amounts(amount: ColumnOrName) -> Column:
    """Sum the amounts in a group, treating nulls as 0 and returning 0 for empty input."""
    return amount_or_zero(F.sum(amount))


def to_cents(price: ColumnOrName) -> Column:
    """Convert a price or invoice total to integer cents."""
    return (as_column(price) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert integer cents to a decimal price; the inverse of `to_cents`."""
    return (as_column(cents).cast("decimal(10,0)") * Decimal("0.01")).cast(PRICE)


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def integer_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the exact integer quotient, avoiding the precision loss of doubles for large values."""
    return F.call_function("div", dividend, divisor)
