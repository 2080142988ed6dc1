"""Map order system codes to labels. Matching is case- and whitespace-sensitive."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import when

# Known codes and their labels.
ORDER_STATUSES = {"O": "open", "F": "fulfilled"}
ORDER_PRIORITIES = {"1-URGENT": "P0", "2-HIGH": "P1", "3-MEDIUM": "P2", "5-LOW": "P4"}
HIGH_PRIORITIES = ("1-URGENT", "2-HIGH")
RETURN_FLAGS = {"R": "returned", "A": "accepted"}
LINE_STATUSES = {"P": "returned", "F": "billed", "O": "shipped"}
UNKNOWN = "unknown"


def _map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    (first_code, first_label), *others = labels.items()
    label = when(code == first_code, first_label)
    for other_code, other_label in others:
        label = label.when(code == other_code, other_label)
    return label


def order_status_label(code: Column) -> Column:
    """Map an order status to ``open`` or ``fulfilled``; other codes and null are ``unknown``."""
    return _map_code_to_label(code, ORDER_STATUSES).otherwise(UNKNOWN)


def order_priority_label(code: Column) -> Column:
    """Map a priority to ``P0``-``P4``. Unspecified maps to null, so there is no ``P3``."""
    return _map_code_to_label(code, ORDER_PRIORITIES)


def is_high_priority(code: Column) -> Column:
    """Return whether the priority is urgent or high, or null if the priority is null."""
    return code.isin(*HIGH_PRIORITIES)


def return_flag_label(code: Column) -> Column:
    """Map a return flag to ``returned`` or ``accepted``; other flags and null are ``unknown``."""
    return _map_code_to_label(code, RETURN_FLAGS).otherwise(UNKNOWN)


def is_return(code: Column) -> Column:
    """Treat any line that is not accepted as a return, including unsettled and null flags."""
    return ~code.eqNullSafe("A")


def line_status_label(code: Column) -> Column:
    """Map a line status to ``returned``, ``billed`` or ``shipped``; other codes map to null."""
    return _map_code_to_label(code, LINE_STATUSES)
