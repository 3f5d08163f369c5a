"""Column expressions for subscription cycle lengths and order precedence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps order type substrings to cycle lengths in months. The first match wins.
CYCLE_MONTHS_BY_MARKER = {"3m": 3, "6m": 6, "9m": 9}
UNMAPPED_CYCLE = 0

# Matches up to three digits followed by the standalone unit 'm': 'plan_13m', but not 'vial_3ml'.
_CYCLE_MONTHS_PATTERN = r"(?<![0-9])([0-9]{1,3})[mM](?![A-Za-z])"

# Days after the end of a cycle within which a new order still counts as a renewal.
CHURN_WINDOW_DAYS = 90

# Sort key for a provider's orders. The order with the highest key is the latest.
ORDER_PRECEDENCE = (
    "order_date",
    "dw_load_timestamp",
    "order_id",
    "subscription_cycle_months",
)


def cycle_of(order_type: Column) -> Column:
    """Map an order type to its cycle length in months using a case-sensitive substring match."""
    matches = (
        F.when(order_type.contains(marker), months)
        for marker, months in CYCLE_MONTHS_BY_MARKER.items()
    )
    return F.coalesce(*matches, F.lit(UNMAPPED_CYCLE)).cast("bigint")


def parse_cycle_months(order_type: Column) -> Column:
    """Extract the month count from an order type (case-insensitive), returning null if absent."""
    return F.regexp_extract(order_type, _CYCLE_MONTHS_PATTERN, 1).try_cast("bigint")


def stated_cycle(order_type: Column) -> Column:
    """Return any parsed month count, or ``UNMAPPED_CYCLE``. Matches more strictly than ``cycle_of``."""
    return F.coalesce(parse_cycle_months(order_type), F.lit(UNMAPPED_CYCLE))


def latest_order(condition: Column | None = None) -> Column:
    """Aggregate function: return the latest order as a struct of the ``ORDER_PRECEDENCE`` columns.

    Unlike a ranking window, this is partially aggregated before the shuffle, so skew is not an issue.
    """
    order = F.struct(*ORDER_PRECEDENCE)
    return F.max(order if condition is None else F.when(condition, order))


def cycle_end(order: Column) -> Column:
    """Return the cycle end date for an order struct, clamped to the last day of a shorter month."""
    return F.add_months(
        order["order_date"], order["subscription_cycle_months"].cast("int")
    )
