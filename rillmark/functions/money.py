"""Decimal conversions for monetary amounts, so that sums don't depend on row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, raise_error, when

AMOUNT_TYPE = "decimal(38,6)"
CENTS_TYPE = "decimal(18,2)"


def to_decimal_amount(price: Column) -> Column:
    """Cast a floating-point price to ``decimal(38,6)``. NaN and infinity become null; magnitudes >= 1e32 raise."""
    overflow_error = raise_error(
        format_string("the price %s has too many digits for an exact sum", price)
    )
    return when(
        F.abs(price) < float("inf"),
        coalesce(price.try_cast(AMOUNT_TYPE), overflow_error),
    )


def to_cents(amount: Column) -> Column:
    """Round an amount to two decimal places, with ties rounded away from zero."""
    return F.round(amount, 2).cast(CENTS_TYPE)
