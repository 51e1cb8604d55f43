"""Spelling variants of a corpus' words: which words differ by a single edit, and which form each stands for.

A single insertion, deletion or replacement lies in one part of the longer
word; outside that part both words are equal.  So every word is filed once per
part under the letters outside it, and only words in one file are compared:
their code points are laid out as padded matrices, flush left and flush right,
and blocks of rows are compared with blocks further down.  Two words are one
edit apart if their common prefix and suffix together reach the longer length
minus one.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

PART = 3         # code points in a part of a word, so that a file holds few words
MOST_PARTS = 16  # longer words have longer parts instead
CELLS = 1 << 22  # matrix cells compared at a time
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(text: Column) -> Column:
    """Maximal runs of Latin letters, A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit("[a-zÀ-ÿ]+"), F.lit(0))


def word_counts(words: DataFrame, least_length: int = 6, least_count: int = 5, word: str = "word") -> DataFrame:
    """Distinct words (``word``) of a table of occurrences and how often each occurs (``n``), without short and rare ones."""
    return (words.select(F.col(word).alias("word")).where(F.length("word") >= least_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def near_words(counts: DataFrame) -> DataFrame:
    """Pairs of words that are one edit apart, both ways round: ``word``, ``near`` and ``near_n``, the latter's count."""
    own = F.length("word")
    parts = lambda length: F.least(F.ceil(length / PART), F.lit(MOST_PARTS)).cast("int")
    # A word meets words of its own length, and as the shorter one those with one code point more.
    lengths = counts.select("word", "n", F.explode(F.array(own, own + 1)).alias("longer"))
    filed = lengths.select("*", F.explode(F.sequence(F.lit(0), parts(F.col("longer")) - 1)).alias("part"))
    edge = lambda part: F.floor(part * F.col("longer") / parts(F.col("longer"))).cast("int")
    filed = filed.withColumns({"since": edge(F.col("part")), "until": edge(F.col("part") + 1)})
    after = F.col("longer") - F.col("until")
    filed = filed.withColumn("file", F.xxhash64("longer", "part", F.substring("word", F.lit(1), F.col("since")),
                                                F.substring("word", own - after + 1, after)))
    filed = filed.select("longer", "file", "since", "until", "word", "n")
    ordered = filed.repartition("longer", "file").sortWithinPartitions("longer", "file")
    return ordered.mapInArrow(_compare_files, "word string, near string, near_n long")


def _compare_files(batches):
    """Compare the words of each file; rows come sorted by file, which may go on in the next batch."""
    rest = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if rest is None else pa.concat_tables([rest, rows])
        file = rows.column("file").to_numpy()
        open_from = int(np.flatnonzero(np.diff(file))[-1]) + 1 if (file != file[-1]).any() else 0
        rest = rows.slice(open_from)
        yield from _pairs(rows.slice(0, open_from))
    if rest is not None:
        yield from _pairs(rest)


def _pairs(rows: pa.Table):
    longer = rows.column("longer").to_numpy()
    cuts = [0, *(np.flatnonzero(np.diff(longer)) + 1).tolist(), len(longer)]
    for begin, end in zip(cuts, cuts[1:]):
        if end - begin > 1:
            yield from _pairs_of_length(rows.slice(begin, end - begin), int(longer[begin]))


def _pairs_of_length(rows: pa.Table, longer: int):
    """Compare all rows with those 1, 2, ... further down, as far as files reach; ``longer`` is the longer word's length."""
    words = rows.column("word").combine_chunks()
    n, file = rows.column("n").to_numpy(), rows.column("file").to_numpy()
    since, until = rows.column("since").to_numpy(), rows.column("until").to_numpy()
    texts = words.to_pylist()
    length = np.array([len(t) for t in texts])
    code_points = lambda own: np.array(own, f"<U{longer}").view(np.uint32).reshape(len(own), longer)
    step = max(1, CELLS // longer)
    for shift in range(1, len(file)):
        first = np.flatnonzero((file[:-shift] == file[shift:]))
        if not len(first):
            return
        first = first[np.maximum(length[first], length[first + shift]) == longer]
        for at in range(0, len(first), step):
            a = first[at:at + step]
            b = a + shift
            prefix = _equal_from_left(*(code_points([texts[i] for i in x]) for x in (a, b)))
            suffix = _equal_from_left(*(code_points([texts[i][::-1] for i in x]) for x in (a, b)))
            # The edit is where the prefix ends; only the file of that part reports the pair, once.
            near = (prefix + suffix >= longer - 1) & (prefix >= since[a]) & (prefix < until[a])
            a, b = a[near], b[near]
            if len(a):
                yield pa.RecordBatch.from_arrays([words.take(pa.array(np.concatenate([a, b]))), words.take(pa.array(np.concatenate([b, a]))),
                                                  pa.array(n[np.concatenate([b, a])])], ["word", "near", "near_n"])


def _equal_from_left(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each pair of different rows."""
    return (a != b).argmax(axis=1)


def spelling_forms(counts: DataFrame, times: int = 5) -> DataFrame:
    """The form that each word of ``counts`` (``word``, ``n``) is a variant of.

    ``form`` is the near word of largest count, the smallest of equal ones, if
    it occurs at least ``times`` (above 1) as often as the word; else null.  ``root`` is where
    following forms ends, the word itself if it has none.  Also returns
    ``n``, ``n_near``, the number of near words, and ``form_n``.
    """
    counts = stored(counts, "words")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("form"),
        (-F.col("best.col1")).alias("form_n"))
    follows = F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False))
    words = stored(best.withColumns({c: F.when(follows, F.col(c)) for c in ("form", "form_n")}), "forms")
    # Counts grow at least `times`-fold from form to form, which bounds the steps; each round doubles their length.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = math.floor(math.log(most / least, times)) + 1 if least else 0
    ends = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(max(0, steps - 1).bit_length()):
        ends = stored(ends, "roots")
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        ends = ends.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))
    return words.join(ends, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
