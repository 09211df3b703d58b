"""Monetary arithmetic that is deterministic regardless of row order.

Summing dollars as doubles accumulates rounding error that depends on task completion order. Whole
cents are integers, which doubles add exactly up to 2**53, or ninety trillion dollars. Amounts are
therefore summed in cents and converted back to dollars once, at the end. Totals in cents can be
stored, merged and re-aggregated without drift. Unlike decimals, they have no overhead compared with
ordinary doubles and they preserve infinite values.

String arguments for amounts and conditions can be column names or any other SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

# Decimal places beyond these are floating-point error: 1.005 dollars is 100.49999999999999 cents.
_CENT_DIGITS = 6


def cents(amount: str) -> Column:
    """Convert dollars to cents. The result is an exact integer unless it has fractional cents."""
    return expr(_to_cents_sql(amount))


def sum_cents(amount: str, where: str | None = None) -> Column:
    """Sum a dollar amount in cents. Rows that do not match ``where``, if given, count as 0."""
    return expr(_sum_sql(amount, where))


def round_cents(amount: str) -> Column:
    """Round an amount in cents half up to a whole cent."""
    return expr(_round_sql(amount))


def cents_to_dollars(amount: str) -> Column:
    """Convert cents to dollars, rounded half up to two decimals."""
    return expr(f"{_round_sql(amount)} / 100")


def sum_dollars(amount: str, where: str | None = None) -> Column:
    """Sum a dollar amount and round the total half up to two decimals."""
    return cents_to_dollars(_sum_sql(amount, where))


def mean_dollars(total_cents: Column, count: Column) -> Column:
    """Return the mean in dollars, rounded half up, or null if the count is zero."""
    return F.round(try_divide(F.round(total_cents, _CENT_DIGITS), count)) / 100


def is_finite(amount: str) -> Column:
    """Check that an amount is not null, NaN or infinite."""
    return expr(f"coalesce(abs({amount}) < double('Infinity'), false)")


def _to_cents_sql(amount: str) -> str:
    scaled = f"({amount}) * 100"
    return f"if(rint({scaled}) / 100 = ({amount}), rint({scaled}), {scaled})"


def _sum_sql(amount: str, where: str | None) -> str:
    cents_sql = _to_cents_sql(amount)
    return f"sum({cents_sql})" if where is None else f"sum(if({where}, {cents_sql}, 0))"


def _round_sql(amount: str) -> str:
    # round() converts to decimal internally, so skip it for the common case of whole cents.
    return f"if(rint({amount}) = ({amount}), {amount}, round(round({amount}, {_CENT_DIGITS})))"
