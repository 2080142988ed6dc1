"""Exact decimal types and expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, raise_error, try_divide, when

MONEY_TYPE = "decimal(16,3)"
# Types for sums of source amounts (scale 2) and derived amounts (scale 3).
GROSS_TOTAL_TYPE = "decimal(38,2)"
NET_TOTAL_TYPE = "decimal(38,3)"

# Amount columns shared by both fact tables, ordered from gross to net.
AMOUNT_COLUMNS = (
    "gross_item_sales_amount",
    "item_discount_amount",
    "item_tax_amount",
    "net_item_sales_amount",
)


def to_money(amount: Column) -> Column:
    """Cast to ``MONEY_TYPE``, rounding half away from zero. Overflow raises in any ANSI mode."""
    overflow = when(
        amount.isNotNull(), raise_error(f"an amount overflows {MONEY_TYPE}")
    )
    return coalesce(amount.cast(MONEY_TYPE), overflow)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
