"""Integrity checks on the raw feeds: keys, references and value domains.

Each check is one aggregation over the feeds; none collects rows to the
driver, and the results are small reports keyed by the violation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cleaning


def check_primary_key(feed: DataFrame, table: str, key: str) -> DataFrame:
    """Keys that are null or held by several rows, with row and distinct-row counts."""
    full_row = F.struct(*[F.col(c) for c in feed.columns])
    per_row = feed.groupBy(key, full_row.alias("_row")).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(key).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.where(F.col(key).isNull() | (F.col("rows") > 1))
            .select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("key_value"),
                    F.col("rows").cast("long").alias("rows"), F.col("distinct_rows").cast("long").alias("distinct_rows")))


def check_foreign_key(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str,
                      reference: str) -> DataFrame:
    """Non-null child values with no parent row, and how many child rows hold each."""
    counts = (child.where(F.col(child_col).isNotNull())
              .groupBy(F.col(child_col).alias("missing_id")).agg(F.count(F.lit(1)).alias("child_rows")))
    parents = parent.select(F.col(parent_col).alias("_pid")).where(F.col("_pid").isNotNull())
    return (counts.join(parents, F.col("missing_id") == F.col("_pid"), "left_anti")
            .select(F.lit(reference).alias("reference"), "missing_id", "child_rows"))


PRODUCT_LENGTHS = {"name": 128}
CUSTOMER_LENGTHS = {"first_name": 64, "last_name": 32, "email": 128, "address1": 128, "address2": 128,
                    "city": 32, "st": 4}


def _count_rules(feed: DataFrame, table: str, rules: list[tuple[str, str, F.Column]]) -> DataFrame:
    """Count every rule's violations in one pass over the feed, then unpivot."""
    sums = feed.agg(*[F.sum(F.when(cond, 1).otherwise(0)).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    entries = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                                 F.col(f"r{i}").cast("long").alias("violations"))
                        for i, (col, rule, _) in enumerate(rules)])
    return (sums.select(F.inline(entries))
            .where(F.col("violations") > 0)
            .select(F.lit(table).alias("table_name"), "column_name", "rule", "violations"))


def check_domains(product_feed: DataFrame, customer_feed: DataFrame) -> DataFrame:
    """Per (table, column, rule), the number of raw values that break their declared domain."""
    p_rules = [(c, "too_long", cleaning.too_long(F.col(c), n)) for c, n in PRODUCT_LENGTHS.items()]
    p_rules.append(("price_text", "bad_price", cleaning.bad_price(F.col("price_text"))))
    c_rules = [(c, "too_long", cleaning.too_long(F.col(c), n)) for c, n in CUSTOMER_LENGTHS.items()]
    c_rules.append(("zip", "bad_zip", cleaning.bad_zip(F.col("zip"))))
    c_rules.append(("dob", "bad_date", cleaning.bad_us_date(F.col("dob"))))
    return _count_rules(product_feed, "product_feed", p_rules).unionByName(
        _count_rules(customer_feed, "customer_feed", c_rules))


def zip_city_conflicts(customer_feed: DataFrame) -> DataFrame:
    """Cleaned zips whose rows name more than one (city, state) pair, nulls counting as values."""
    located = customer_feed.select(cleaning.pad_zip(F.col("zip")).alias("zip"), "city", "st")
    per_pair = (located.where(F.col("zip").isNotNull())
                .groupBy("zip", "city", "st").agg(F.count(F.lit(1)).alias("_n")))
    return (per_pair.groupBy("zip").agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").alias("rows"))
            .where(F.col("variants") > 1)
            .select("zip", F.col("variants").cast("long"), F.col("rows").cast("long")))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
