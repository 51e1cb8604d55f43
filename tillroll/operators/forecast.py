"""Monthly demand per product, as a weighted mean of its earlier months.

Each month back counts ``decay`` times the one after it.  Which decay is used
is learned: the candidates forecast the latest earlier months from those before
them, and the one with the smallest squared error over all products wins.  A
decay of one is the plain average.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECAYS = (1.0, 0.97, 0.9, 0.8, 0.6)
TRIAL_MONTHS = 6


def _weighted_mean(decay: float, month: int) -> Column:
    """Mean of the units of months 0 to ``month`` - 1, the latest weighing most; months without sales count as 0."""
    total = sum(decay ** back for back in range(month))
    weight = F.pow(F.lit(decay), F.lit(month - 1) - F.col("n"))
    return F.coalesce(F.sum(F.when(F.col("n") < month, F.col("units") * weight)), F.lit(0.0)) / F.lit(total or 1.0)


def forecast_demand(product: DataFrame, lines: DataFrame, orders: DataFrame, month: date | None = None) -> DataFrame:
    """Forecast each product's units in a calendar month, by default that of the latest order.

    ``forecast_units`` depends only on orders placed before the month, and is 0
    for a product without earlier sales.  ``actual_units`` are those sold in
    the month.  Undated orders are left out.  Without any dated order and
    ``month`` the month is null.
    """
    dated = orders.where("date_placed is not null").select("order_id", F.trunc("date_placed", "month").alias("month"))
    month = month.replace(day=1) if month else dated.agg(F.max("month")).first()[0]
    first = dated.where(F.col("month") < F.lit(month)).agg(F.min("month")).first()[0]
    known = (month.year - first.year) * 12 + month.month - first.month if first else 0

    n = (F.year("month") - F.lit(first.year if first else 0)) * 12 + F.month("month") - F.lit(first.month if first else 0)
    monthly = lines.join(dated.where(F.col("month") <= F.lit(month)), "order_id").groupBy("product_id", "month").agg(
        F.sum("quantity").alias("units")).withColumn("n", n)
    per_product = monthly.groupBy("product_id")

    best = DECAYS[0]
    trials = range(max(1, known - TRIAL_MONTHS), known)
    if trials:
        errors = per_product.agg(*[
            F.pow(_weighted_mean(decay, trial) - F.coalesce(F.sum(F.when(F.col("n") == trial, F.col("units"))), F.lit(0)), F.lit(2))
            .alias(f"e{i}_{trial}") for i, decay in enumerate(DECAYS) for trial in trials])
        sums = errors.agg(*[F.sum(sum((F.col(f"e{i}_{t}") for t in trials), F.lit(0.0))) for i in range(len(DECAYS))]).first()
        best = min(zip(sums, DECAYS), key=lambda x: (x[0] or 0.0, -x[1]))[1]
    forecast = per_product.agg(_weighted_mean(best, known).alias("forecast"),
                               F.sum(F.when(F.col("month") == F.lit(month), F.col("units"))).alias("actual"))
    return product.select("product_id").join(forecast, "product_id", "left").select(
        "product_id", F.lit(month).cast("date").alias("month"), F.coalesce("forecast", F.lit(0.0)).alias("forecast_units"),
        F.coalesce("actual", F.lit(0)).cast("long").alias("actual_units"))
