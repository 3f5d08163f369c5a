"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"
RATIO_TYPE = "decimal(38,9)"

# Dividing two operands of this type yields decimal(38,9) in Spark, so the result is rounded once.
# Wider operands would lose scale; narrower ones would cause double rounding.
_RATIO_OPERAND_TYPE = "decimal(29,2)"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_TYPE)


def mean(amount: Column | str) -> Column:
    """Aggregate function: return the mean to nine decimal places, or null if there are no values."""
    return safe_divide(F.sum(amount), F.count(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide amounts to nine decimal places (HALF_UP), returning null on division by zero."""
    return F.try_divide(
        _to_column(numerator).cast(_RATIO_OPERAND_TYPE),
        _to_column(denominator).cast(_RATIO_OPERAND_TYPE),
    ).cast(RATIO_TYPE)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def signed_log(value: Column | str) -> Column:
    """Compute sign(x) ln(1 + |x|) to compress long-tailed amounts, preserving order and sign."""
    number = _to_column(value).cast("double")
    return F.signum(number) * F.log1p(F.abs(number))
