"""Licence notices in texts, found through a positional index of rare words, in DataFrame expressions only.

Every notice is indexed under its rarest words by the corpus, with their places
in it.  Where a text has such a word, the notice would begin at a known place,
and places on which several of its rare words agree are looked at: the
notice's key phrases must stand there word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RARE_WORDS = 3   # index words of a notice
AGREEING = 2     # of which so many must stand at their places
_SHIFT = 1 << 40  # notice number and place share one long while they are made distinct

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Notice:
    """A notice's words in order, the phrases of it that must stand at their places, and its label."""

    label: str
    text: str
    keys: tuple[str, ...]


def phrase(label: str, text: str) -> Notice:
    """A notice that is one phrase, all of it mandatory."""
    return Notice(label, text, (text,))


NAMES = (phrase("mit", "mit license"), phrase("apache", "apache license"), phrase("gpl", "general public license"))

# Opening or naming lines of widely used public licences.
NOTICES = (
    phrase("cc-by-nc", "licensed under cc by nc"),
    phrase("cc-by-sa", "licensed under cc by sa"),
    phrase("mpl", "mozilla public license"),
    phrase("apache-2.0", "apache license version 2"),
    phrase("gpl-2.0", "general public license version 2"),
    phrase("gpl-3.0", "general public license version 3"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
                  "documentation files the software to deal in the software without restriction",
           ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
                  "that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                  "hereby granted", ("permission to use copy modify", "with or without fee")),
)


def license_words(text: Column) -> Column:
    """Words of a text in order: ASCII letters and digits and all other characters beyond ASCII, A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, NOT_A_WORD), "")


def rare_words(docs: DataFrame, notices: tuple[Notice, ...], text: str = "text") -> list[list[str]]:
    """The words of each notice that the fewest documents hold, rarest first.

    Only words of the notices are counted, so the counts stay few however many documents there are.
    """
    known = sorted({w for n in notices for w in n.text.split()})
    held = docs.select(F.explode(F.array_distinct(F.filter(license_words(F.col(text)), lambda w: w.isin(known)))).alias("word"))
    count = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return [sorted(set(n.text.split()), key=lambda w: (count.get(w, 0), w))[:RARE_WORDS] for n in notices]


def _index(notices: tuple[Notice, ...], rare: list[list[str]]) -> tuple[Column, Column, list[str]]:
    """Postings by rare word, the notices themselves, and the rare words."""
    postings: dict[str, list[int]] = {}
    shapes = []
    for number, (notice, own) in enumerate(zip(notices, rare)):
        words = notice.text.split()
        for place, word in enumerate(words):
            if word in own:
                postings.setdefault(word, []).append(number * _SHIFT - place)
        keys = [(_place(words, k), k) for k in (key.split() for key in notice.keys)]
        shapes.append(F.struct(
            F.array(*map(F.lit, words)).alias("words"),
            F.array(*[F.struct(F.lit(p).alias("place"), F.lit(w).alias("word")) for p, w in enumerate(words) if w in own]).alias("rare"),
            F.array(*[F.struct(F.lit(p).alias("place"), F.array(*map(F.lit, k)).alias("words")) for p, k in keys]).alias("keys")))
    by_word = F.create_map(*[x for w, p in sorted(postings.items()) for x in (F.lit(w), F.array(*[F.lit(v).cast("long") for v in p]))])
    return by_word, F.array(*shapes), sorted(postings)


def _place(words: list[str], key: list[str]) -> int:
    return next(i for i in range(len(words)) if words[i:i + len(key)] == key)


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = NAMES + NOTICES, text: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Every place of a licence notice in every text.

    Returns the id, ``n_words`` and ``places``: an array of (``notice``, its
    position in ``notices``; ``start``, counted in words from 0; ``share``, the
    part of the notice's words that stand at their places).  A one-phrase
    notice is found wherever its words stand in a row; a longer one may differ
    in other words, but not in its key phrases and in at most one of its rare
    words.  Null texts are empty; repeated rows each get their own result.
    """
    by_word, shapes, rare = _index(notices, rare_words(docs, notices, text))
    df = docs.select(F.col(id_col), license_words(F.col(text)).alias("words"))
    hits = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), i)))
    starts = lambda i: F.transform(F.element_at(by_word, F.get("words", i)), lambda p: p + i)
    df = df.withColumn("found", F.array_distinct(F.flatten(F.transform(hits, starts))))
    # A notice before the first word would have a negative start; adding half the shift keeps its number right.
    number = lambda c: F.floor((c + F.lit(_SHIFT // 2)) / F.lit(_SHIFT)).cast("int")
    df = df.withColumn("found", F.transform("found", lambda c: F.struct(
        number(c).alias("notice"), (c - number(c).cast("long") * F.lit(_SHIFT)).cast("int").alias("start"))))
    at = lambda start, place: F.get("words", start + place)
    shape = lambda c: F.get(shapes, c.notice)
    agree = lambda c: F.size(F.filter(shape(c).rare, lambda r: at(c.start, r.place) == r.word)) >= F.least(F.size(shape(c).rare), F.lit(AGREEING))
    stands = lambda c: F.forall(shape(c).keys, lambda k: F.slice("words", c.start + k.place + 1, F.size(k.words)) == k.words)
    df = df.withColumn("found", F.filter("found", lambda c: (c.start >= 0) & agree(c)))
    df = df.withColumn("found", F.filter("found", stands))
    same = lambda c: F.size(F.filter(F.transform(shape(c).words, lambda w, i: at(c.start, i) == w), lambda s: s))
    return df.select(id_col, F.size("words").cast("long").alias("n_words"), F.transform("found", lambda c: F.struct(
        c.notice.alias("notice"), c.start.alias("start"), (same(c) / F.size(shape(c).words)).alias("share"))).alias("places"))


def labels_of(places: Column, notices: tuple[Notice, ...]) -> Column:
    """Distinct labels of the places found, in order, joined by commas."""
    names = F.array(*[F.lit(n.label) for n in notices])
    return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: F.get(names, p.notice)))), ",")
