"""Document fingerprints by winnowing, in DataFrame expressions only.

Every run of ``GRAM`` words is hashed, and every window of ``WINDOW``
consecutive hashes keeps its smallest, the rightmost of equal ones, with its
position.  Two texts that share ``GRAM + WINDOW - 1`` words in a row therefore
share a fingerprint, and its positions say where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8
_PLACE = (1 << 26) - 1  # low bits that hold a position while windows are compared


def _pairwise(left: Column, right: Column, combine) -> Column:
    """Combine two arrays of which the second is the first shifted, as far as both reach."""
    return F.zip_with(F.slice(left, F.lit(1), F.size(right)), right, combine)


def _both(x: Column, y: Column) -> Column:
    return F.xxhash64(x, y)


def _from(values: Column, shift: int) -> Column:
    return F.slice(values, F.lit(shift + 1), F.greatest(F.size(values) - shift, F.lit(0)))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, an array of (place, hash) in order of place; ``text`` must not be null.

    Places count words from 0.  A text of fewer than ``GRAM`` words is one run;
    one without words has no fingerprint.
    """
    a, b = f"_{out}_a", f"_{out}_b"
    words = F.filter(F.split(F.col(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    df = df.withColumn(a, F.transform(words, lambda w: F.xxhash64(w)))
    # Runs of 2, 4 and 5 words, each from two shorter ones.
    df = df.withColumn(b, _pairwise(F.col(a), _from(F.col(a), 1), _both))
    df = df.withColumn(b, _pairwise(F.col(b), _from(F.col(b), 2), _both))
    df = df.withColumn(b, F.when(F.size(a) >= GRAM, _pairwise(F.col(b), _from(F.col(a), 4), _both))
                       .when(F.size(a) > 0, F.array(F.xxhash64(a))).otherwise(F.col(a)))
    # Ordered by hash, then by place from the right.
    df = df.withColumn(a, F.transform(b, lambda h, i: h.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(F.lit(_PLACE) - i)))
    least = F.col(a)
    for shift in (1, 2, 4):
        df = df.withColumn(f"{a}{shift}", _pairwise(least, _from(least, shift), lambda x, y: F.least(x, y)))
        least = F.col(f"{a}{shift}")
    kept = F.when(F.size(a) > WINDOW, F.array_distinct(least)).when(F.size(a) > 0, F.array(F.array_min(a))).otherwise(F.col(a))
    place = lambda v: F.lit(_PLACE) - v.bitwiseAND(F.lit(_PLACE))
    df = df.withColumn(out, F.transform(kept, lambda v: F.struct(place(v).alias("place"),
                                                                 F.get(b, place(v).cast("int")).alias("hash"))))
    return df.drop(a, b, *[f"{a}{s}" for s in (1, 2, 4)])


def as_text(fingerprint: Column) -> Column:
    """The fingerprint as ``place:hash`` entries, joined by commas."""
    return F.array_join(F.transform(fingerprint, lambda x: F.concat_ws(":", x.place, F.hex(x.hash))), ",")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of the hashes of two fingerprints; 1 if neither has any."""
    both = F.size(F.array_intersect(a.hash, b.hash))
    either = F.size(F.array_union(a.hash, b.hash))
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def with_next(docs: DataFrame) -> tuple[DataFrame, Window]:
    """Lay out documents so that each meets the next one by descending ``doc_id``.

    Ids are cut into ranges at their quantiles, several per shuffle partition;
    the first document of each range also visits the range before it, and the
    very first the last range.  Returns the rows, with ``_visitor`` set on such
    copies, and the window whose ``lead`` is the next document.
    """
    ranges = 1 << (4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))).bit_length()
    bounds = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] or [0]
    bounds = sorted(set(bounds))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    cuts = F.lit(bounds)
    own = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(cuts, at + step - 1) <= F.col("doc_id"), at + step)
                      .otherwise(at))  # binary search for the number of bounds that are not above the id
    firsts = docs.groupBy(own.alias("_range")).agg(F.max("doc_id").alias("doc_id")).where("doc_id is not null")
    before = F.lead("_range").over(Window.orderBy("_range"))
    visits = firsts.select("doc_id", F.coalesce(before, F.min("_range").over(Window.partitionBy())).alias("_visited"))
    # One row per range: small enough to broadcast whatever the number of documents.
    placed = docs.join(F.broadcast(visits), "doc_id", "left").withColumn("_range", own)
    places = F.array(F.struct(F.col("_range"), F.lit(False).alias("_visitor")),
                     F.struct(F.col("_visited").alias("_range"), F.lit(True).alias("_visitor")))
    placed = placed.withColumn("_place", F.explode(F.filter(places, lambda p: p._range.isNotNull())))
    placed = placed.select(*docs.columns, "_place._range", "_place._visitor")
    return placed, Window.partitionBy("_range").orderBy("_visitor", F.col("doc_id").desc())


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and an edited form of it to see how fingerprints follow an edit.

    In the edited text the last ``floor(n / 2)`` of ``n`` code points are
    replaced by the first as many of the next document, by descending
    ``doc_id``; the last document is followed by the first.  Returns
    ``doc_id``, ``n_chars``, ``text``, ``edited``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.  A null text is
    empty.  Rows without an id come last; among equal ids the order is free.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    placed, order = with_next(texts)
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("_next", F.lit(1), half))
    df = placed.withColumn("_next", F.coalesce(F.lead("text").over(order), F.lit("")))
    df = df.withColumn("edited", edited).drop("_next")
    df = with_fingerprint(df, "text", "fingerprint")
    df = df.withColumn("_next", F.lead("fingerprint").over(order)).where(~F.col("_visitor"))
    df = with_fingerprint(df, "edited", "edited_fingerprint")
    return df.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "text", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        F.coalesce(likeness(F.col("fingerprint"), F.col("_next")), F.lit(0.0)).alias("near_next"))
