"""Text quality by a generalised additive model with pairwise interactions.

The model is a table per feature and a table per chosen pair of features.
Cyclic boosting learns them: shallow trees, each grown on one feature or pair
at a time, add their leaves to that table.  Scoring bins the features and adds
up table entries, a few vectorised look-ups per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.word_hashes import word_hashes

FEATURES = ("words", "word_length", "upper", "digits", "symbols", "bars", "stops", "non_ascii", "repeated", "distinct",
            "line_length", "longest_repeat", "symbol_run", "upper_run")
MOST_LABELLED = 100_000  # labelled texts that a fit takes at most
BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE, LEAVES = 150, 0.15, 3
GOOD_FROM = 0.3  # score from which a text counts as good
RUN = 256  # characters; the worst stretch of this length counts beside the average


def _classes() -> np.ndarray:
    """Byte classes: upper case, digit, symbol, bar, sentence mark, beyond ASCII, line end."""
    table = np.zeros((7, 256), np.uint8)
    table[0, 65:91] = table[1, 48:58] = table[5, 128:] = table[6, 10] = 1
    table[2, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 1
    table[3, ord("|")] = 1
    table[4, [ord(c) for c in ".,;:?"]] = 1
    return table


CLASSES = _classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """A row of ``FEATURES`` per text; null and empty texts have zeros throughout."""
    texts = texts.cast(pa.large_string()).fill_null("")
    out = np.zeros((len(texts), len(FEATURES)))
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for first, hashes, bounds in word_hashes(texts):
        last = first + len(bounds) - 1
        edges = offsets[first:last + 1] - offsets[first]
        part = data[offsets[first]:offsets[last]]
        size = np.maximum(1, np.diff(edges))
        sums = np.zeros((len(CLASSES), len(part) + 1), np.int64)
        for c, members in enumerate(CLASSES):
            np.cumsum(members[part], out=sums[c, 1:])
        shares = (sums[:, edges[1:]] - sums[:, edges[:-1]]) / size
        words = np.diff(bounds)
        again = np.zeros(len(hashes) + 1, np.int64)
        np.cumsum(hashes[1:] == hashes[:-1], out=again[1:len(hashes)])
        again[len(hashes):] = again[max(0, len(hashes) - 1)]
        pairs = np.maximum(0, words - 1)
        repeated = (again[np.maximum(bounds[1:] - 1, bounds[:-1])] - again[bounds[:-1]]) / np.maximum(1, pairs)
        rows = out[first:last]
        rows[:, 0] = np.log1p(words)
        rows[:, 1] = size * (words > 0) / np.maximum(1, words)
        rows[:, 2:8] = shares[:6].T
        rows[:, 8] = repeated
        rows[:, 10] = np.log1p(size / (1 + shares[6] * size)) * (words > 0)
        for i, (a, b, x, y) in enumerate(zip(bounds[:-1], bounds[1:], edges[:-1], edges[1:])):
            if a == b:
                continue
            rows[i, 9] = len(np.unique(hashes[a:b])) / np.sqrt(b - a)
            steps = np.arange(a, b, 32)
            ends = np.minimum(steps + 32, b - 1)
            rows[i, 11] = ((again[ends] - again[np.minimum(steps, ends)]) / 32).max()
            steps = np.arange(x, y, RUN // 2)
            ends = np.minimum(steps + RUN, y)
            for column, c in ((12, 2), (13, 0)):
                rows[i, column] = ((sums[c, ends] - sums[c, steps]) / RUN).max()
    return out


@dataclass
class AdditiveModel:
    """Look-up tables over binned features; ``edges`` are the inner bin borders of each feature."""

    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: list[tuple[int, int]]
    pair_tables: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        bins = _binned(features, self.edges)
        total = self.base + sum(table[own] for table, own in zip(self.tables, bins.T))
        coarse = bins * PAIR_BINS // BINS
        for (a, b), table in zip(self.pairs, self.pair_tables):
            total += table[coarse[:, a], coarse[:, b]]
        return 1 / (1 + np.exp(-total))


def _binned(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, x, "right") for e, x in zip(edges, features.T)], axis=1)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = LEAVES) -> np.ndarray:
    """Leaf values of a shallow tree over ordered bins: each split takes the largest gain left."""
    value = lambda g, h: g / (h + 1.0)
    parts = [(0, len(gradient))]
    g, h = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    while len(parts) < leaves:
        best = (1e-9, None, None)
        for part, (a, b) in enumerate(parts):
            cuts = np.arange(a + 1, b)
            if len(cuts):
                left, right = (g[cuts] - g[a], h[cuts] - h[a]), (g[b] - g[cuts], h[b] - h[cuts])
                gain = left[0] * value(*left) + right[0] * value(*right) - (g[b] - g[a]) * value(g[b] - g[a], h[b] - h[a])
                best = max(best, (gain.max(), part, int(cuts[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        a, b = parts.pop(best[1])
        parts += [(a, best[2]), (best[2], b)]
    out = np.zeros(len(gradient))
    for a, b in parts:
        out[a:b] = value(g[b] - g[a], h[b] - h[a])
    return out


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features: one cut on the first, then one on the second in each half."""
    best, found = -1.0, np.zeros_like(gradient)
    for cut in range(1, len(gradient)):
        out = np.vstack([np.broadcast_to(_tree(gradient[rows].sum(axis=0), weight[rows].sum(axis=0), 2),
                                         (len(gradient[rows]), gradient.shape[1])) for rows in (slice(0, cut), slice(cut, None))])
        if (gain := float((out * gradient).sum())) > best:
            best, found = gain, out
    return found


def fit(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fit the tables to 0/1 labels; without both labels the score is constant."""
    share = min(1 - 1e-3, max(1e-3, float(labels.mean()))) if len(labels) else 0.5
    n = features.shape[1]
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1])) if len(labels) else np.zeros(0) for x in features.T]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((n, BINS)), [], np.zeros((0, PAIR_BINS, PAIR_BINS)))
    if len(np.unique(labels)) < 2:
        return model
    bins = _binned(features, edges)
    coarse = bins * PAIR_BINS // BINS
    total = np.full(len(labels), model.base)

    def slopes(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cells, labels - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(ROUNDS):
        for f in range(n):
            step = RATE * _tree(*slopes(bins[:, f], BINS))
            model.tables[f] += step
            total += step[bins[:, f]]
    cells = {(a, b): coarse[:, a] * PAIR_BINS + coarse[:, b] for a in range(n) for b in range(a)}
    square = lambda x: x.reshape(PAIR_BINS, PAIR_BINS)
    grown = {pair: tuple(map(square, slopes(own, PAIR_BINS ** 2))) for pair, own in cells.items()}
    gains = {pair: float((_pair_tree(*x) * x[0]).sum()) for pair, x in grown.items()}
    model.pairs = sorted(gains, key=gains.get, reverse=True)[:PAIRS]
    model.pair_tables = np.zeros((len(model.pairs), PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 5):
        for i, pair in enumerate(model.pairs):
            step = RATE * _pair_tree(*map(square, slopes(cells[pair], PAIR_BINS ** 2)))
            model.pair_tables[i] += step
            total += step.ravel()[cells[pair]]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Learn from the texts of labelled documents whose ``crc32(doc_id)`` modulo 5 isn't 0.

    At most ``MOST_LABELLED`` of them are used, chosen by hash.  Rows with a
    null label, and ids that are labelled but absent, are ignored.
    """
    wanted = labels.where("quality in (0, 1)").where(~is_held_out()).select("doc_id", F.col("quality").alias("label"))
    wanted = wanted.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(text_features(batch.column(1)).tolist())], ["label", "features"])

    # The labelled ids are bounded by MOST_LABELLED, so they can go to every task.
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted), "doc_id").select(F.col("label").cast("int"), "text")
    rows = texts.mapInArrow(run, "label int, features array<double>").toArrow().combine_chunks()
    if not rows.num_rows:
        return fit(np.zeros((0, len(FEATURES))), np.zeros(0))
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    order = np.lexsort((*features.T, rows.column("label").to_numpy()))  # whatever order the tasks ended in
    return fit(features[order], rows.column("label").to_numpy()[order].astype(float))


def is_held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def with_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``score``, the probability that a text is good, to the documents; every text has one, null texts too.

    A column of that name is replaced; all others stay as they are.
    """
    docs = docs.drop("score")
    schema = docs.select("*", F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.score(text_features(batch.column("text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, schema)
