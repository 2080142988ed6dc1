"""Bucket customers, suppliers and stock into bands by amount.

Reports depend on these exact boundaries, including the gaps: a lifetime value of 999,999.50 gets
neither a tier nor a flag.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

# Lifetime value: tier 1 has an upper bound, tier 2 a lower bound, the others inclusive ranges.
TIER1_MAX = 200_000
TIER2_THRESHOLD = 2_000_000
TIER3_RANGE = (1_000_000, 1_999_999)
TIER4_RANGE = (0, 999_999)
HIGH_VALUE_THRESHOLD = 3_000_000
MID_VALUE_RANGE = (1_000_000, 2_999_999)
LOW_VALUE_RANGE = (0, 999_999)

# Band label -> exclusive upper bound.
STOCK_BANDS = {"Low Stock": 100, "Normal Stock": 500}
CUSTOMER_BALANCE_BANDS = {"Bad Debt": 0, "Low": 2_500, "Medium": 7_500}
SUPPLIER_BALANCE_BANDS = {"Negative Balance": 0, "Low": 5_000, "Medium": 15_000}


def _assign_band(
    amount: Column, upper_bounds: Mapping[str, int], top_band: str
) -> Column:
    """Return the first band whose upper bound exceeds the amount. Null maps to ``top_band``."""
    band = lit(top_band)
    for label, upper_bound in reversed(upper_bounds.items()):
        band = when(amount < upper_bound, label).otherwise(band)
    return band


def customer_tier(lifetime_value: Column) -> Column:
    """Map a lifetime value to its tier. From lowest to highest, the tiers are 1, 4, 3, 2."""
    return (
        when(lifetime_value <= TIER1_MAX, "tier1")
        .when(lifetime_value > TIER2_THRESHOLD, "tier2")
        .when(lifetime_value.between(*TIER3_RANGE), "tier3")
        .when(lifetime_value.between(*TIER4_RANGE), "tier4")
    )


def customer_value_flags(lifetime_value: Column) -> dict[str, Column]:
    """Return the three ``Y``/``N`` lifetime value flags, keyed by column name."""
    conditions = {
        "is_high_value": lifetime_value > HIGH_VALUE_THRESHOLD,
        "is_mid_value": lifetime_value.between(*MID_VALUE_RANGE),
        "is_low_value": lifetime_value.between(*LOW_VALUE_RANGE),
    }
    return {
        name: when(condition, "Y").otherwise("N")
        for name, condition in conditions.items()
    }


def stock_status(quantity: Column) -> Column:
    """Return an offer's stock status. Only zero is out of stock; negative quantities are low."""
    stock_band = _assign_band(quantity, STOCK_BANDS, "High Stock")
    return when(quantity == 0, "Out of Stock").otherwise(stock_band)


def customer_balance_segment(balance: Column) -> Column:
    """Map a customer's account balance to its segment."""
    return _assign_band(balance, CUSTOMER_BALANCE_BANDS, "High")


def supplier_balance_segment(balance: Column) -> Column:
    """Map a supplier's account balance to its segment."""
    return _assign_band(balance, SUPPLIER_BALANCE_BANDS, "High")
