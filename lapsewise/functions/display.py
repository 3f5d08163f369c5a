"""Number formatting for dashboards. Rounding is HALF_UP, zero is unsigned, and nulls propagate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_number(value: Column) -> Column:
    """Format a count with thousands separators, e.g. '1,235'."""
    return F.format_number(value, 0)


def whole_dollars(amount: Column) -> Column:
    """Format an amount as whole dollars, e.g. '$1,235' or '-$1,235'."""
    # Round first, because format_number uses HALF_EVEN rounding.
    dollars = F.round(amount, 0)
    return F.concat(
        F.when(dollars < 0, "-$").otherwise("$"), F.format_number(F.abs(dollars), 0)
    )


def percent(share: Column) -> Column:
    """Format a fraction as a percentage, e.g. '32.0%'."""
    return F.concat(F.format_number(F.round(share, 3) * 100, 1), F.lit("%"))
