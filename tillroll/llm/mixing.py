"""Mix sources to target weights, by weighted sampling without replacement.

Every source gets a budget of words.  A budget of more than the whole source
takes complete epochs first; the fraction left is sampled by Efraimidis and
Spirakis: each document draws an exponential key scaled by its quality weight,
and documents are taken in key order until the prefix sum meets the budget.
The document at the budget's edge is taken in part.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import stored, whole_row

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_RANGE = 2000  # about as many documents of one source are sorted together


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def prose_weight(text: Column) -> Column:
    """Quality weight from 0.5 to 2, rising with the share of lower-case and caseless letters."""
    others = F.length(F.regexp_replace(text, r"[\p{Ll}\p{Lo}]+", ""))
    return F.coalesce(F.lit(2.0) - F.lit(1.5) * others / F.nullif(F.length(text), F.lit(0)), F.lit(0.5))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Divide ``share`` times the corpus among sources by weight, none above ``most`` times its size.

    ``sizes`` has a row per source (``source``, ``source_size``).  Sources take
    the weights in turn by code point order, null last.  What a capped source
    can't use goes to the others by weight, so all uncapped targets are one
    level times their weight; sources are capped in order of cap by weight.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    whole = Window.partitionBy()
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    left = sizes.select(
        "source", "source_size", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * F.lit(float(most))).alias("cap"),
        (F.sum("source_size").over(whole) * F.lit(float(share))).alias("budget")).select(
        "*", (F.col("budget") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))).alias("budget_left"),
        (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))).alias("weight_left"))
    capped = F.col("cap") * F.col("weight_left") <= F.col("budget_left") * F.col("weight")
    level = F.max(F.when(~capped, F.col("budget_left") / F.col("weight_left"))).over(whole)
    return left.select("source", "source_size",
                       F.when(capped, F.col("cap")).otherwise(F.least("cap", level * F.col("weight"))).alias("target"))


def mix_sources(docs: DataFrame, size: Column, quality: Column, weights: Sequence[float] = (5, 2, 1),
                share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Say how many words of each document a mix of sources takes.

    Returns ``docs`` with ``size``, ``source_size``, ``target`` and ``taken``
    (all of them replaced if present, in any case).  Other columns are kept as they are, whatever their names.  ``taken`` above ``size`` means that the
    document is repeated, one below that only its leading words are wanted.
    Documents without a source form a source of their own, the last one; empty
    texts have size 0 and take 0.  Reruns agree; rows that are equal in id and
    size are interchangeable.  An empty table stays empty.
    """
    own = whole_row(docs, "size", "source_size", "target", "taken")
    # Sizes and weights may be costly to tell from a text and are needed three times.
    sized = stored(docs.select(own, "doc_id", "source", size.alias("size"), F.greatest(quality, F.lit(1e-6)).alias("_weight")), "sized")
    ranges = max(1, sized.count() // ROWS_PER_RANGE)
    uniform = (F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    sized = sized.select("row", "doc_id", "source", "size", (-F.log(uniform) / F.col("_weight")).alias("_key"),
                         F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("_source"))
    sized = sized.withColumn("_range", F.floor((F.lit(1.0) - F.exp(-F.col("_key"))) * F.lit(ranges)))

    cells = sized.groupBy("_source", "_range").agg(F.sum("size").alias("_cell"), F.first("source").alias("source"))
    sizes = cells.groupBy("_source").agg(F.sum("_cell").alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sizes, weights, share, most)
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("-")).alias("_source"), "source_size", "target")
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("_source", "_range", F.coalesce(F.sum("_cell").over(before), F.lit(0)).alias("_before")).join(
        targets, "_source")

    within = Window.partitionBy("_source", "_range").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(cells, ["_source", "_range"]).withColumn(
        "_before", F.col("_before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    rest = F.round("target").cast("long") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0).cast("long"), F.least("size", rest - F.col("_before")))
    return placed.select("row.*", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))
