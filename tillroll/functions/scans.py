"""Prior-value scans in commit order that spread a hot key over many tasks.

"The last price before this change" or "the latest event time of any earlier
change" is a scan over rows ordered by a commit position.  A plain window
partitioned by product (or by nothing) runs a whole product, or the whole
table, in one task.  Here rows are first cut into ranges of the position:

1. inside each (key, range) a window gives the prior value within the range;
2. each (key, range) is summarised to one row (its last or largest value),
   and a window over those few summary rows carries the value of all
   earlier ranges forward;
3. the carried value is joined back and combined with the in-range value.

Step 1 spreads a hot key over as many tasks as it has ranges; step 2 runs on
one row per (key, range).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About as many rows fall into one position range, so ranges multiply with the input.
ROWS_PER_RANGE = 20_000


def with_ranges(df: DataFrame, order_col: str, ranges: int | None = None) -> DataFrame:
    bounds = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count("*").alias("n")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    if lo is None:
        return df.withColumn("_range", F.lit(0).cast("long"))
    ranges = ranges or math.ceil(bounds["n"] / ROWS_PER_RANGE)
    width = max(1, math.ceil((hi - lo + 1) / ranges))
    return df.withColumn("_range", F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width)).cast("long"))


def _over_ranges(keys: list[str]):
    base = Window.partitionBy(*keys) if keys else Window
    return base.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)


def prior_value(df: DataFrame, keys: list[str], order_col: str, value: Column, out_col: str, how: str = "last",
                ranges: int | None = None) -> DataFrame:
    """Add ``out_col``: over rows of the same keys with a smaller ``order_col``,
    the last non-null ``value`` (``how="last"``) or the largest (``how="max"``).
    """
    d = with_ranges(df.withColumn("_v", value), order_col, ranges)
    inside = Window.partitionBy(*keys, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    if how == "last":
        d = d.withColumn("_in", F.last("_v", ignorenulls=True).over(inside))
        summary = d.groupBy(*keys, "_range").agg(F.max_by("_v", F.when(F.col("_v").isNotNull(),
                                                                         F.col(order_col))).alias("_s"))
        before = _over_ranges(keys)
        carry = summary.select(*keys, "_range", F.last("_s", ignorenulls=True).over(before).alias("_carry"))
        combine = F.coalesce(F.col("_in"), F.col("_carry"))
    elif how == "max":
        d = d.withColumn("_in", F.max("_v").over(inside))
        summary = d.groupBy(*keys, "_range").agg(F.max("_v").alias("_s"))
        before = _over_ranges(keys)
        carry = summary.select(*keys, "_range", F.max("_s").over(before).alias("_carry"))
        combine = F.greatest(F.col("_in"), F.col("_carry"))
    else:
        raise ValueError(f"unknown scan {how!r}")
    joined = d.join(carry, [*keys, "_range"], "left")
    return joined.withColumn(out_col, combine).drop("_v", "_in", "_carry", "_range")


def prior_sums(df: DataFrame, keys: list[str], order_col: str, values: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """Add a column per entry of ``values``: its sum over rows of the same keys with a smaller ``order_col``, 0 if none.

    No two rows of the same keys may share an ``order_col``.
    """
    d = with_ranges(df.select("*", *[value.alias(f"_v_{name}") for name, value in values.items()]), order_col, ranges)
    inside = Window.partitionBy(*keys, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    totals = d.groupBy(*keys, "_range").agg(*[F.sum(f"_v_{name}").alias(f"_s_{name}") for name in values])
    carry = totals.select(*keys, "_range", *[F.sum(f"_s_{name}").over(_over_ranges(keys)).alias(f"_c_{name}") for name in values])
    within = d.select(*df.columns, "_range", *[F.sum(f"_v_{name}").over(inside).alias(f"_i_{name}") for name in values])
    return within.join(carry, [*keys, "_range"]).select(*df.columns, *[
        (F.coalesce(f"_i_{name}", F.lit(0)) + F.coalesce(f"_c_{name}", F.lit(0))).alias(name) for name in values])
