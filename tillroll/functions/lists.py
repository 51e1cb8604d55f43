"""Ordered, distinct, separator-joined lists per group, built without a hot task.

A report row such as "every buyer of a product" can hold a large share of all
customers for a popular product.  The list is therefore built in two rounds:

1. distinct (group, id) pairs are grouped by (group, id range) and each range
   is joined into a partial string sorted by id; ranges cut the span of the
   ids (taken from the id table, one narrow scan) into equal parts;
2. the partial strings of a group are joined in range order.

Round 1 spreads a hot group over many tasks.  Round 2 only concatenates one
partial string per id range, so the work left for a single group is the size
of its final value, which the report has to hold anyway.

Both rounds send the text of every entry between tasks.  Callers therefore name
the few groups that need them (:func:`large_groups`); the entries of all other
groups are sent once and joined at their destination.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.workspace import materialise

# Groups with more entries are built in ranges, all others at once.
ENTRIES_AT_ONCE = 10_000
# Without known id bounds, ids are split into ranges of 2**ID_RANGE_BITS.
ID_RANGE_BITS = 14
# With known id bounds, about as many ids fall into one range, so ranges multiply with the ids.
IDS_PER_RANGE = 10_000


def id_bounds(ids: DataFrame, col: str) -> tuple | None:
    """Smallest value, largest value and count of an id column: one narrow scan, used to size id ranges.

    The table may hold ids that no list contains, or repeat them; that only changes the sizes.
    """
    row = ids.agg(F.min(col).alias("lo"), F.max(col).alias("hi"), F.count(col).alias("n")).first()
    return None if row["lo"] is None else tuple(row)


def _id_range(id_col: str, bounds: tuple | None) -> Column:
    if bounds is None:
        return F.shiftright(F.col(id_col), ID_RANGE_BITS)
    lo, hi, n = bounds
    width = math.ceil((hi - lo + 1) / math.ceil(n / IDS_PER_RANGE))
    # Ids outside the bounds still land in some range; order across ranges is kept by the floor.
    return F.floor((F.col(id_col) - F.lit(lo)) / F.lit(width)).cast("long")


def large_groups(rows: DataFrame, group_col: str) -> DataFrame:
    """Groups with more than ``ENTRIES_AT_ONCE`` rows; ``rows`` is any table with at least one row per entry of a group."""
    return materialise(rows.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
                       .where((F.col("_n") > ENTRIES_AT_ONCE) & F.col(group_col).isNotNull()).select(group_col))


def _by_size(rows: DataFrame, group_col: str, large: DataFrame | None, at_once, in_ranges) -> DataFrame:
    """Build the ``large`` groups (None: all) with ``in_ranges`` and the others with ``at_once``."""
    if large is None:
        return in_ranges(rows)
    if large.isEmpty():
        return at_once(rows)
    return (at_once(rows.join(F.broadcast(large), group_col, "left_anti"))
            .unionByName(in_ranges(rows.join(F.broadcast(large), group_col, "left_semi"))))


def ordered_list(pairs: DataFrame, group_col: str, id_col: str, label_col: str, sep: str,
                 out_col: str, bounds: tuple | None = None, large: DataFrame | None = None, once: bool = False) -> DataFrame:
    """One row per group: distinct labels sorted by numeric id, joined by ``sep``.

    ``pairs`` holds (group_col, id_col, label_col); repeated (group, id) pairs
    count once and a null label leaves its entry out.  Groups whose entries are
    all left out have no row; callers left-join the result to their key table,
    which gives those keys a null list.  ``large`` holds the groups to build in
    ranges of ids, by default all.  ``once`` says that no (group, id) pair is
    repeated, which saves a shuffle.
    """
    def joined(rows: DataFrame, keys: list[str], key: str, text: str, name: str) -> DataFrame:
        entries = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col(text).alias("v"))))
        return rows.groupBy(*keys).agg(F.array_join(F.transform(entries, lambda e: e["v"]), sep).alias(name))

    def in_ranges(rows: DataFrame) -> DataFrame:
        partial = joined(rows.withColumn("_range", _id_range(id_col, bounds)), [group_col, "_range"], id_col, "_label", "_part")
        return joined(partial, [group_col], "_range", "_part", out_col)

    known = pairs.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    distinct = (known.select(group_col, id_col, F.col(label_col).alias("_label")) if once
                else known.groupBy(group_col, id_col).agg(F.min(label_col).alias("_label")))
    whole = _by_size(distinct, group_col, large, lambda rows: joined(rows, [group_col], id_col, "_label", out_col), in_ranges)
    return whole.select(group_col, F.nullif(F.col(out_col), F.lit("")).alias(out_col))


def _entries(rows: DataFrame, group_col: str, key_col: str, fields: list[tuple[str, F.Column]]) -> DataFrame:
    return rows.select(group_col, F.struct(F.col(key_col).alias("_k"), *[c.alias(n) for n, c in fields]).alias("_e"))


def _sorted_entries(entries: DataFrame, keys: list[str], fields: list[tuple[str, F.Column]], name: str) -> DataFrame:
    return entries.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list("_e")),
                                                  lambda e: F.struct(*[e[n].alias(n) for n, _ in fields])).alias(name))


def small_array(rows: DataFrame, group_col: str, key_col: str, fields: list[tuple[str, F.Column]], out_col: str) -> DataFrame:
    """What :func:`ordered_array` returns, for groups that are all small: each is built at once."""
    return _sorted_entries(_entries(rows, group_col, key_col, fields), [group_col], fields, out_col)


def ordered_array(rows: DataFrame, group_col: str, key_col: str, fields: list[tuple[str, F.Column]],
                  out_col: str, bounds: tuple | None = None, large: DataFrame | None = None) -> DataFrame:
    """One row per group: an array of structs built from ``fields``, sorted by ``key_col``.

    The ``large`` groups, by default all, are built in the same two rounds as by
    :func:`ordered_list`: partial arrays per (group, key range), then the partial
    arrays of a group are concatenated in range order.  The key itself is not
    part of the entries.
    """
    def in_ranges(entries: DataFrame) -> DataFrame:
        partial = _sorted_entries(entries.withColumn("_range", _id_range("_e._k", bounds)), [group_col, "_range"], fields, "_part")
        return (partial.groupBy(group_col)
                .agg(F.flatten(F.transform(F.array_sort(F.collect_list(F.struct(F.col("_range").alias("k"),
                                                                                   F.col("_part").alias("v")))),
                                           lambda e: e["v"])).alias(out_col)))

    return _by_size(_entries(rows, group_col, key_col, fields), group_col, large,
                    lambda e: _sorted_entries(e, [group_col], fields, out_col), in_ranges)
