"""Passages that several documents share, by sparse suffix arrays.

Instead of every suffix of every text only those at minimiser positions are
kept: of each ``MINIMISER_WINDOW`` consecutive word runs the one with the least
hash.  The choice depends on the words alone, so a passage of ``LEAST_WORDS``
words has a kept suffix at the same place in every document.  Suffixes that
begin with a run seen in another document are sorted by what follows, and each
is compared with its neighbours and extended to the right and to the left.

That decides a run that stands at two places, or among the same words everywhere.
Otherwise a suffix with other words before the run may sort in between two that
match, so all windows of ``LEAST_WORDS`` words around such a run are looked up by
hash as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored
from tillroll.llm.word_hashes import grams, word_hashes

LEAST_WORDS = 50
GRAM = 25
MINIMISER_WINDOW = LEAST_WORDS - GRAM + 1
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SUFFIX = "gram long, after string, before string, doc_id long, place int"
_FOUND = f"first_word int, end_word int, {_SUFFIX}"


def _minimisers(hashes: np.ndarray) -> np.ndarray:
    """Places of the least of each window of run hashes; all runs of a shorter text are one window."""
    if len(hashes) <= MINIMISER_WINDOW:
        return np.array([int(hashes.argmin())]) if len(hashes) else np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, MINIMISER_WINDOW)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def _around(runs: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash of the words around each run of a text that a match of ``LEAST_WORDS`` words with it can hold."""
    reach = LEAST_WORDS - GRAM
    before, after = np.minimum(at, reach), np.minimum(len(runs) - 1 - at, reach)
    parts = np.stack([runs[at - before], runs[at + after], (before * LEAST_WORDS + after).astype(np.uint64)])
    return grams(parts.T.ravel(), 3)[::3]


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run hash and place of every suffix kept, and the hash of what stands around it."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, hashes, bounds in word_hashes(batch.column(1)):
            runs, owners, places, kept, around = grams(hashes, GRAM), [], [], [], []
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if b - a >= GRAM:
                    at = _minimisers(runs[a:b - GRAM + 1])
                    owners.append(np.full(len(at), ids[first + i]))
                    places.append(at)
                    kept.append(runs[a + at])
                    around.append(_around(runs[a:b - GRAM + 1], at))
                    # A run that the document has twice counts as one with mixed surroundings: neighbours
                    # of one document can fill the border of a partition, and hide those of another.
                    _, which, often = np.unique(kept[-1], return_inverse=True, return_counts=True)
                    around[-1] = np.where(often[which] > 1, at.astype(around[-1].dtype), around[-1])
            if kept:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(kept).view(np.int64)), pa.array(np.concatenate(owners), pa.int64()),
                     pa.array(np.concatenate(places), pa.int32()), pa.array(np.concatenate(around).view(np.int64))],
                    ["gram", "doc_id", "place", "around"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What stands around each kept run: as many words as decide whether a match is long enough."""
    reach = LEAST_WORDS - GRAM
    for batch in batches:
        for at in range(0, len(batch), 200):
            rows = []
            for doc_id, text, starts in zip(*(c.to_pylist() for c in batch.slice(at, 200).columns)):
                words = _WORD.findall(text)
                for start in starts:
                    place = start["place"]
                    rows.append((start["gram"], " ".join(words[place + GRAM:place + GRAM + reach]),
                                 " ".join(words[max(0, place - reach):place][::-1]), doc_id, place))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32()))], ["gram", "after", "before", "doc_id", "place"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of ``LEAST_WORDS`` words that holds one of the given runs, by the hashes of its first and last run."""
    reach = LEAST_WORDS - GRAM
    for batch in batches:
        ids, places = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
        for first, hashes, bounds in word_hashes(batch.column(1)):
            runs, owners, begins, at = grams(hashes, GRAM), [], [], []
            for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if (size := b - a - LEAST_WORDS + 1) > 0:
                    own = places[first + i].values.to_numpy()
                    steps = np.bincount(np.clip(own - reach, 0, size), minlength=size + 1) - np.bincount(np.clip(own + 1, 0, size), minlength=size + 1)
                    begins.append(np.flatnonzero(np.cumsum(steps[:size])))
                    owners.append(np.full(len(begins[-1]), ids[first + i]))
                    at.append(a + begins[-1])
            if at:
                at = np.concatenate(at)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs[at].view(np.int64)), pa.array(runs[at + reach].view(np.int64)), pa.array(np.concatenate(owners), pa.int64()),
                     pa.array(np.concatenate(begins), pa.int32())], ["head", "tail", "doc_id", "first_word"])


def _shared_words(a: str, b: str) -> int:
    if a == b:
        return a.count(" ") + 1 if a else 0
    count = 0
    for x, y in zip(a.split(" "), b.split(" ")):
        if x != y or not x:
            break
        count += 1
    return count


def _matches(rows: Iterator[tuple]) -> Iterator[tuple[int, int, tuple]]:
    """(first word, end word, row) for sorted suffixes that match a neighbour of another document long enough."""
    def compare(a: tuple, b: tuple) -> Iterator[tuple[int, int, tuple]]:
        after, before = _shared_words(a[1], b[1]), _shared_words(a[2], b[2])
        if GRAM + after + before >= LEAST_WORDS:
            for row in (a, b):
                yield row[4] - before, row[4] + GRAM + after, row

    earlier, own = None, []  # last suffix of the document before, and those of the present one
    for row in rows:
        if own and (row[0], row[3]) != (own[0][0], own[0][3]):
            if row[0] == own[0][0]:
                for one in own:
                    yield from compare(one, row)
                earlier = own[-1]
            else:
                earlier = None
            own = []
        if earlier:
            yield from compare(earlier, row)
        own.append(row)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches within a sorted partition, and its first and last suffix to be compared across partitions."""
    edges: list[tuple] = []

    def rows() -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if len(edges) < 2:
                    edges.append(row)
                edges[-1] = row
                yield row

    held: dict[tuple, None] = {}
    for first, end, row in _matches(rows()):
        held[first, end, None, None, None, row[3], None] = None
        if len(held) >= 20_000:
            yield _found(list(held))
            held = {}
    yield _found([*held, *((None, None, *row) for row in edges)])


def _found(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int32(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int32())
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [x.split()[0] for x in _FOUND.split(", ")])


def _across(table: pa.Table) -> pa.Table:
    rows = sorted(set(zip(*(table.column(c).to_pylist() for c in ("gram", "after", "before", "doc_id", "place")))))
    found = [(row[3], first, end) for first, end, row in _matches(iter(rows))]
    return pa.table({n: pa.array([x[i] for x in found], t) for i, (n, t) in enumerate(
        (("doc_id", pa.int64()), ("first_word", pa.int32()), ("end_word", pa.int32())))})


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Find passages of at least ``LEAST_WORDS`` words that also stand in another document.

    Returns a row per passage: ``doc_id``, ``first_word`` and ``end_word``
    (counted from 0, end exclusive); passages that touch or overlap are one.
    Words are compared as written, white space is not.  Texts that are null or
    shorter have no passage, nor has what a document repeats only within
    itself.  Rows without an id are left out; rows with equal ids are one document.
    """
    texts = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    starts = texts.mapInArrow(_starts, "gram long, doc_id long, place int, around long")
    shared = starts.groupBy("gram").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
                                        ((F.count("*") > 2) & (F.min("around") < F.max("around"))).alias("mixed")).where("low < high")
    # Stored, so that the join has an exchange of its own, whose large partitions Spark splits.
    wanted = starts.join(stored(shared.select("gram", "mixed"), "shared-runs"), "gram")
    wanted = stored(wanted.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "place", "mixed")).alias("starts")), "shared-starts")
    suffixes = texts.join(wanted, "doc_id").select("doc_id", "text", "starts").mapInArrow(_suffixes, _SUFFIX)
    order = ["gram", "after", "before", "doc_id", "place"]
    found = suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours, _FOUND)
    return _joined(found, _repeated_windows(texts, wanted))


def _repeated_windows(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Windows that another document has too, around runs that neighbours alone don't decide."""
    mixed = wanted.select("doc_id", F.filter("starts", lambda s: s.mixed).place.alias("places")).where(F.size("places") > 0)
    windows = texts.join(mixed, "doc_id").select("doc_id", "text", "places").mapInArrow(
        _windows, "head long, tail long, doc_id long, first_word int")
    windows = stored(windows, "windows")
    repeated = windows.groupBy("head", "tail").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    return windows.join(stored(repeated.select("head", "tail"), "repeated-windows"), ["head", "tail"]).select(
        "doc_id", "first_word", (F.col("first_word") + LEAST_WORDS).alias("end_word"))


def _joined(found: DataFrame, windows: DataFrame) -> DataFrame:
    """Unite the matches and repeated windows of each document."""
    found = stored(found, "matches")
    # Two suffixes per partition: few, however long the input.
    edges = found.where("gram is not null").withColumn("all", F.lit(0)).groupBy("all").applyInArrow(_across, "doc_id long, first_word int, end_word int")
    spans = found.where("gram is null").select("doc_id", "first_word", "end_word").unionByName(edges).unionByName(windows)
    each = spans.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("first_word", "end_word"))).alias("spans"))
    last = lambda done: F.element_at(done, -1)
    unite = lambda done, s: F.when((F.size(done) > 0) & (s.first_word <= last(done).end_word), F.concat(
        F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(last(done).first_word.alias("first_word"), F.greatest(
            last(done).end_word, s.end_word).alias("end_word"))))).otherwise(F.array_append(done, s))
    none = F.array().cast("array<struct<first_word: int, end_word: int>>")
    return each.select("doc_id", F.inline(F.aggregate("spans", none, unite)))
