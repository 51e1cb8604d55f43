"""Exact money arithmetic.

Decimal products and sums widen inside Spark; they are cast back to the
declared column type.  With ANSI mode on, a value that does not fit raises
an error instead of turning into a null or a wrong number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll import schemas


def line_total(unit_price: Column, quantity: Column) -> Column:
    """unit_price × quantity as decimal(7,2); null when either is null; overflow fails."""
    return (unit_price * quantity.cast("decimal(10,0)")).cast(schemas.LINE_TOTAL)


def order_total_sum(line_totals: Column) -> Column:
    """Exact sum of non-null line totals as decimal(8,2); overflow fails."""
    return F.sum(line_totals).cast(schemas.ORDER_TOTAL)


def money_sum(values: Column) -> Column:
    return F.sum(values).cast(schemas.MONEY_SUM)


def default_quantity(quantity: Column) -> Column:
    """A missing quantity counts as one unit; zero and negatives pass through."""
    return F.coalesce(quantity, F.lit(1))
