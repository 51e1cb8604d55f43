"""Encode texts into the pieces of a SentencePiece vocabulary, and decode them again.

The segmentation of a word is the best path through the lattice of its pieces.
Words that make up at least one in ``WORDS_AT_MOST`` of a corpus are solved as
tables: substrings up to the longest piece are exploded and joined to the piece
table, the edges are grouped by word, and a fold over the word's positions
keeps the best path to each (Viterbi).  No more than ``WORDS_AT_MOST`` such words can
exist, so every task can hold their pieces.  Rarer words take the same fold where they occur.

Encoding loses nothing: characters without a piece become byte pieces.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.storage import stored

# A word takes the spaces before it along; a line end is a word, since no piece crosses it.
WORD = r"\x20*[^\x20\n]+|\n|\x20+"
WORDS_AT_MOST = 2_000_000
LONGEST_WORD = 48  # characters; longer ones are folded where they occur
BYTE_SCORE = -1e9  # so low that bytes are used only where no path of pieces exists
UNREACHED = -1e300
ZIPF_SHIFT, ZIPF_SUM = 10, 8  # probability of rank r: one in ZIPF_SUM * (ZIPF_SHIFT + r)
KEPT_WORDS = 200_000  # rarer words whose pieces a task remembers before it starts afresh


@dataclass
class Vocabulary:
    """Pieces with id and score, spaces written as such, and the ids of the 256 byte pieces."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: list[int]
    texts: dict[int, bytes] = field(init=False)

    def __post_init__(self) -> None:
        if any("\n" in p for p in self.pieces):
            raise ValueError("pieces with line ends aren't supported")
        self.longest = max(map(len, self.pieces), default=1)
        self.texts = {i: p.encode() for p, (i, _) in self.pieces.items()} | {x: bytes([b]) for b, x in enumerate(self.byte_ids)}
        # Prefix tree; a step leads to (further steps, id, score), where a mere prefix has no chance by its score.
        self.tree: dict[str, tuple] = {}
        for piece in sorted(self.pieces):
            steps = self.tree
            for c in piece[:-1]:
                steps = steps.setdefault(c, ({}, -1, -math.inf))[0]
            steps[piece[-1]] = ({}, *self.pieces[piece])

    def fold(self, word: str) -> list[int]:
        """Ids of the best path: highest sum of scores, then the shortest last piece."""
        size = len(word)
        score, begin, own = [UNREACHED] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        score[0] = 0.0
        for at in range(size + 1):
            if score[at] == UNREACHED:
                score[at], begin[at] = score[at - 1] + BYTE_SCORE, at - 1
            steps, here, end = self.tree, score[at], at
            for c in word[at:at + self.longest]:
                if c not in steps:
                    break
                steps, piece, gain = steps[c]
                end += 1
                if here + gain >= score[end]:
                    score[end], begin[end], own[end] = here + gain, at, piece
        ids, end = [], size
        while end:
            if own[end] >= 0:
                ids.append(own[end])
            else:
                ids += [self.byte_ids[b] for b in reversed(word[begin[end]:end].encode())]
            end = begin[end]
        return ids[::-1]

    def spell(self, ids: Iterable[int]) -> str:
        """The text that ids stand for, without the space that encoding puts before it."""
        return b"".join(map(self.texts.__getitem__, ids)).decode()[1:]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a SentencePiece model file; it must have byte pieces.

    Unigram models hold log probabilities.  Models learned by merging hold the
    negative rank of each merge instead, which no sum of scores can rely on;
    by Zipf's law the logarithm of the rank stands in for the probability.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    byte_ids, pieces = [0] * 256, {}
    for i in range(model.get_piece_size()):
        name = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(name[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[name.replace("▁", " ")] = (i, model.get_score(i))
    if all(score == int(score) for _, score in pieces.values()):
        pieces = {p: (i, -math.log(ZIPF_SUM * (ZIPF_SHIFT - score))) for p, (i, score) in pieces.items()}
    if not any(byte_ids):
        raise ValueError("the vocabulary has no byte pieces")
    return Vocabulary(pieces, byte_ids)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(WORD), F.lit(0))


def frequent_words(docs: DataFrame) -> DataFrame:
    """The words (``word``) that make up at least one in ``WORDS_AT_MOST`` of all, and aren't overlong."""
    counts = stored(docs.where("text != ''").select(F.explode(_words(F.col("text"))).alias("word")).groupBy("word").count(), "words")
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("count") * WORDS_AT_MOST >= total).where(F.length("word") <= LONGEST_WORD).select("word")


def segment_words(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Piece ids (``ids``) of distinct words, for all that pieces can spell."""
    rows = [(p, i, float(s)) for p, (i, s) in vocabulary.pieces.items()]
    pieces = words.sparkSession.createDataFrame(rows, "piece string, id int, score double")
    begins = words.select("word", F.explode(F.sequence(F.lit(0), F.length("word") - 1)).alias("begin"))
    sizes = F.sequence(F.lit(1), F.least(F.lit(vocabulary.longest), F.length("word") - F.col("begin")))
    parts = begins.select("word", "begin", F.explode(sizes).alias("size"))
    parts = parts.select("*", F.substring("word", F.col("begin") + 1, F.col("size")).alias("piece"))
    edge = F.struct((F.col("begin") + F.col("size")).alias("end"), "begin", "score", "id")
    # The piece table is as large as the vocabulary, whatever the corpus.
    lattice = parts.join(F.broadcast(pieces), "piece").groupBy("word").agg(F.collect_list(edge).alias("edges"))

    start = F.struct(F.lit(0.0).alias("score"), F.lit(0).alias("begin"), F.lit(0).alias("id"))
    way = lambda best: lambda e: F.when(F.get(best, e.begin).isNotNull(), F.struct(
        (F.get(best, e.begin).score + e.score).alias("score"), e.begin.alias("begin"), e.id.alias("id")))
    reach = lambda best, end: F.array_append(best, F.array_max(F.transform(
        F.filter("edges", lambda e: e.end == end), way(best))))
    positions = F.sequence(F.lit(1), F.length("word"))
    nullable = F.slice(F.array(start, F.lit(None)), 1, 1)  # positions that no piece ends at stay null
    solved = lattice.withColumn("best", F.aggregate(positions, nullable, reach))
    solved = solved.where(F.get("best", F.length("word")).isNotNull())
    back = lambda path, _: F.when(path.end == 0, path).otherwise(F.struct(
        F.get("best", path.end).begin.alias("end"), F.array_prepend(path.ids, F.get("best", path.end).id).alias("ids")))
    path = F.struct(F.length("word").alias("end"), F.array().cast("array<int>").alias("ids"))
    return solved.select("word", F.aggregate(positions, path, back, lambda path: path.ids).alias("ids"))


class PieceTable(dict):
    """Piece ids by word, as the bytes of 32-bit numbers; words it lacks are folded when they are asked for."""

    def __init__(self, vocabulary: Vocabulary, known: dict[str, bytes]) -> None:
        super().__init__(known)
        self.vocabulary, self.added = vocabulary, 0

    def __missing__(self, word: str) -> bytes:
        if self.added >= KEPT_WORDS:
            for _ in range(self.added):
                self.popitem()  # takes the latest first, so the words given at the start stay
            self.added = 0
        self.added += 1
        ids = self[word] = array("i", self.vocabulary.fold(word)).tobytes()
        return ids


class Encoder:
    """Encodes texts in tasks, with the pieces of frequent words at hand."""

    def __init__(self, spark: SparkSession, vocabulary: Vocabulary, words: DataFrame) -> None:
        known: dict[str, bytes] = {}
        for batch in segment_words(words, vocabulary).toArrow().to_batches():
            ids = batch.column("ids")
            data, ends = ids.flatten().to_numpy().astype(np.int32).tobytes(), np.cumsum([0, *ids.value_lengths().to_numpy()]) * 4
            known.update(zip(batch.column("word").to_pylist(), (data[a:b] for a, b in zip(ends, ends[1:]))))
        self.shared = spark.sparkContext.broadcast((vocabulary, known))

    def with_tokens(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Add ``tokens``, the piece ids of ``text``; null and empty texts have none.

        With ``decoded``, add the text that these ids spell in a column of that
        name.  Other columns pass through.
        """
        added = ["tokens", "decoded"][:1 + decoded]
        shared, docs = self.shared, docs.drop(*added)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            vocabulary, known = shared.value
            split, pieces_of = re.compile(WORD).findall, PieceTable(vocabulary, known).__getitem__
            for batch in batches:
                for at in range(0, len(batch), 200):
                    part = batch.slice(at, 200)
                    ids = [b"".join(map(pieces_of, split(" " + text))) if text else b"" for text in part.column("text").to_pylist()]
                    ends = np.cumsum([0, *map(len, ids)]) // 4
                    new = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))]
                    if decoded:
                        new.append(pa.array([vocabulary.spell(memoryview(x).cast("i")) for x in ids], pa.string()))
                    yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *added])

        empty = [F.lit(None).cast("array<int>").alias("tokens"), F.lit("").alias("decoded")]
        return docs.mapInArrow(run, docs.select("*", *empty[:len(added)]).schema)


def corpus_encoder(docs: DataFrame, model_path: str) -> Encoder:
    """An encoder for a corpus, with the words that are frequent in it solved beforehand."""
    return Encoder(docs.sparkSession, load_vocabulary(model_path), frequent_words(docs))
