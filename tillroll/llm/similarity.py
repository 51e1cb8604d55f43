"""Documents whose word shingles overlap: an exact Jaccard self-join by T-occurrence search.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  The join never compares all documents:

1. Documents with equal sets become one class, so copies cost nothing further.
2. Every class posts only its rarest shingles, so many that linked classes share
   at least one in twenty of all their shingles among those posted.  Rarity
   comes from a fixed-size table of counts over all shingles of the corpus; it
   orders the shingles and decides no result.
3. A posting list elects one of its classes as its centre, and its classes join
   the centre's group.  A class with too few shared postings has no partner and
   joins none; others leave out the groups behind so few of their postings that
   two linked classes must still meet in another one.  A large group is cut
   into blocks, and every two blocks meet.
4. In a group, a T-occurrence search finds the partners of each class: short
   inverted lists are merged and counted, the longest ones are probed by
   binary search only for classes that can still reach the overlap needed.
   Classes already connected are not compared again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.storage import stored
from tillroll.llm.word_hashes import shingle_sets

COUNT_SLOTS = 1 << 18  # counters of the shingle frequency table, whatever the corpus size
COUNT_PARTS = 64
PROBE_COST = 0.01  # of a binary search against merging one list entry; lower sets more lists aside
SHARED_OF = 20  # linked sets share one in so many of their shingles among those posted
BLOCK = 1000  # classes of one group that are loaded together; a task holds two blocks


def similar_documents(docs: DataFrame, shingle: int = 4, percent: int = 85) -> DataFrame:
    """Group documents linked by ``100 * |A ∩ B| >= percent * |A ∪ B|``.

    Reads ``doc_id`` and ``text`` of ``docs``; other columns are ignored.
    Returns a row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest ``doc_id`` reachable over links.  A text
    that is null or has no word links with nothing; neither does its row's id
    change when ids repeat, and a null id never becomes a component's id unless
    the component has no other.  An empty table gives an empty table.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    scanned = stored(texts.mapInArrow(_scan(shingle), "doc_id long, n_shingles long, digest binary, part int, counts binary"),
                     "shingle-sets")
    sets = scanned.where("part is null").select("doc_id", "n_shingles", "digest", _set_id().alias("set_id"))
    classes = sets.where("n_shingles > 0").groupBy("digest", "set_id").agg(F.min("doc_id").alias("first_id"),
                                                                            F.first("n_shingles").alias("n_shingles"))

    postings = texts.mapInArrow(_post(shingle, percent, _frequencies(scanned)), "gram long, set_id long")
    centres = postings.groupBy("gram").agg(F.min("set_id").alias("centre"), F.max("set_id").alias("last"))
    groups = _groups(postings.join(centres.where("centre < last"), "gram"), classes, percent)
    links = _links(texts, stored(groups, "groups"), shingle, percent)

    roots = connected_components(links)
    labelled = classes.join(roots, classes.set_id == roots.node, "left").select(
        "digest", "first_id", F.coalesce("root", "set_id").alias("root"))
    least = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(least, "root").select("digest", "component_id")
    return sets.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _set_id():
    """The first half of a set's digest as a long."""
    return F.conv(F.hex(F.substring("digest", 1, 8)), 16, -10).cast("long")


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _as_id(digest: bytes) -> int:
    return int.from_bytes(digest[:8], "big", signed=True)


def _scan(shingle: int):
    """Size and digest of every set, and the partition's counts of shingles by hash slot."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            sizes, digests = [], []
            for one in shingle_sets(batch.column(1), shingle):
                sizes.append(len(one))
                digests.append(_digest(one) if len(one) else None)
                np.add.at(counts, one % COUNT_SLOTS, 1)
            empty = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), empty.cast(pa.int32()),
                 empty.cast(pa.binary())], ["doc_id", "n_shingles", "digest", "part", "counts"])
        if counts.any():
            empty = pa.nulls(COUNT_PARTS)
            yield pa.RecordBatch.from_arrays(
                [empty.cast(pa.int64()), empty.cast(pa.int64()), empty.cast(pa.binary()),
                 pa.array(range(COUNT_PARTS), pa.int32()),
                 pa.array([x.tobytes() for x in counts.reshape(COUNT_PARTS, -1)], pa.binary())],
                ["doc_id", "n_shingles", "digest", "part", "counts"])
    return run


def _frequencies(scanned: DataFrame) -> np.ndarray:
    """Corpus-wide counts by hash slot: a table of fixed size."""
    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table.column("counts"))
        return pa.table({"part": table.column("part")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    parts = scanned.where("part is not null").select("part", "counts")
    totals = parts.groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    if not totals:
        return np.zeros(COUNT_SLOTS, np.int64)
    return np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(totals, key=lambda r: r["part"])])


def _post(shingle: int, percent: int, counts: np.ndarray):
    """The rarest shingles of every set: a set that shares none of them can't reach the threshold."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, owners = [], []
            for one in shingle_sets(batch.column(1), shingle):
                if len(one):
                    keep = len(one) - -(-percent * len(one) // 100) + max(1, len(one) // SHARED_OF)
                    rarest = np.lexsort((one, counts[one % COUNT_SLOTS]))[:keep]
                    grams.append(one[rarest].view(np.int64))
                    owners.append(np.full(keep, _as_id(_digest(one)), np.int64))
            if grams:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(grams)), pa.array(np.concatenate(owners))],
                                                 ["gram", "set_id"])
    return run


def _groups(shared: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The groups (``centre``) that every class with a possible partner joins."""
    behind = shared.groupBy("set_id", "centre").count().join(classes, "set_id")
    smallest_partner = F.ceil(F.col("n_shingles") * percent / 100)
    needed = F.greatest(F.lit(1), F.floor(smallest_partner / SHARED_OF))
    own = Window.partitionBy("set_id")
    up_to_here = F.sum("count").over(own.orderBy("count", "centre").rowsBetween(Window.unboundedPreceding, 0))
    return behind.select("set_id", "centre", "first_id", (F.sum("count").over(own) >= needed).alias("possible"),
                         (2 * up_to_here >= needed).alias("kept")).where("possible and kept").drop("possible", "kept")


def _links(texts: DataFrame, members: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links that connect all linked classes, found group by group."""
    blocks = members.groupBy("centre").count().where("count > 1").select(
        "centre", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    placed = members.join(blocks, "centre").withColumn("own", F.pmod("set_id", "blocks"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    place = F.struct("centre", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    wanted = placed.groupBy(F.col("first_id").alias("doc_id"), "set_id").agg(F.collect_set(place).alias("places"))
    loaded = texts.join(wanted, "doc_id").select(F.explode("places").alias("place"), "set_id", "text")
    return loaded.select("place.*", "set_id", "text").groupBy("centre", "i", "j").applyInArrow(
        _search(shingle, percent), "a long, b long")


def _search(shingle: int, percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("set_id").to_numpy()
        sets = {}
        for own, one in zip(ids, shingle_sets(table.column("text").combine_chunks(), shingle)):
            if _as_id(_digest(one)) == own:  # a repeated id may bring another text
                sets[own] = one
        names = np.array(sorted(sets, key=lambda x: len(sets[x])), np.int64)
        links = linked_sets([sets[x] for x in names], percent)
        return pa.table({"a": pa.array(names[[a for a, _ in links]]), "b": pa.array(names[[b for _, b in links]])}) \
            if links else pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    return run


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between sets of ascending size, enough of them to connect every linked pair.

    For each set, the inverted lists of its members are split: short ones are
    merged and counted, the longest are only probed for sets whose count can
    still reach the overlap that the threshold needs.
    """
    sizes = np.array([len(x) for x in sets], np.int64)
    n = len(sets)
    if n < 2:
        return []
    _, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    keys = np.sort(tokens * n + np.repeat(np.arange(n), sizes))
    starts = np.searchsorted(keys, np.arange(tokens.max() + 2) * n)
    own, ends = np.split(tokens, np.cumsum(sizes)[:-1]), np.diff(starts)
    root, links = np.arange(n), []
    for i in range(1, n):
        low = int(np.searchsorted(sizes[:i] * 100, percent * sizes[i]))
        if low == i or (root[low:i] == root[i]).all():
            continue
        least = -(-percent * int(sizes[i] + sizes[low]) // (100 + percent))
        mine = own[i][np.argsort(ends[own[i]], kind="stable")]
        aside = min(len(mine) - 1, int(least / (1 + PROBE_COST * np.log2(1 + ends[mine[-1]]))))
        short, long = mine[:len(mine) - aside], mine[len(mine) - aside:]
        lists = np.concatenate([keys[starts[t]:starts[t + 1]] for t in short]) % n
        seen = np.bincount(lists[(lists >= low) & (lists < i)], minlength=n)
        rest = np.flatnonzero(seen >= max(1, least - aside))
        step = 1
        while len(rest := rest[root[rest] != root[i]]):
            some, rest, step = rest[:step], rest[step:], step * 2
            wanted = long[:, None] * n + some
            at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            shared = seen[some] + (keys[at] == wanted).sum(axis=0)
            for j in some[100 * shared >= percent * (sizes[i] + sizes[some] - shared)]:
                if root[j] != root[i]:
                    links.append((i, int(j)))
                    root[root == root[j]] = root[i]
    return links
