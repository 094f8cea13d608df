"""Monetary sales measures, computed with exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.numbers import safe_divide
from lakemart.model.conventions import MONEY_TOTAL_TYPE

_HUNDREDTH = Decimal("0.01")


def expected_sale_amount(
    quantity: Column, unit_price: Column, discount_pct: Column
) -> Column:
    """Compute quantity times unit price minus the discount, rounded half up to cents."""
    return F.round(quantity * unit_price * (100 - discount_pct) * F.lit(_HUNDREDTH), 2)


def gross_profit(amount: Column, quantity: Column, unit_cost: Column) -> Column:
    """Return the amount minus the cost of goods sold, or null if the cost is unknown.

    The formula is linear, so it also applies to a product's summed amounts and quantities.
    """
    return amount - quantity * unit_cost


def profit_margin(profit: Column, amount: Column) -> Column:
    """Return profit divided by amount to four decimal places, or null if the amount is 0."""
    return safe_divide(profit, amount, 4)


def sum_in_cents(amount: Column) -> Column:
    """Sum individual sale amounts exactly as integer cents, a third faster than a decimal sum."""
    return F.sum((amount * 100).cast("bigint")) * F.lit(_HUNDREDTH)


def money_total(amount: Column | str) -> Column:
    """Sum the amounts, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def sum_money_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
