"""Personal data in texts: emails, IP addresses, payment cards and phone numbers.

Patterns find the regular forms.  A character tagger, trained on spans that the
patterns label in the corpus itself, adds forms they don't cover, such as phone
numbers without a country code.  Texts are tagged in overlapping windows around
every digit and at sign, without which none of the kinds can be written; where
windows overlap, each character takes its tag from the one it is deeper in.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tagger import Tagger, char_classes, train

KINDS = ("email", "ip", "card", "phone")
WINDOW, STRIDE = 64, 32
TRAINING_WINDOWS = 1500  # windows that a fit takes at most
EPOCHS = 12
SPANS = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
# A match can't begin within a run of digits: where the run's start fails, so does its middle.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TRIGGER = re.compile(r"[0-9@]")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits)))
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """From each at sign outwards, no further than its local part and domain reach, so that long texts take linear time."""
    free, back = 0, text[::-1] if "@" in text else ""
    at = text.find("@")
    while at >= 0:
        if found := _DOMAIN.match(text, at):
            start = len(text) - _LOCAL.match(back, len(text) - at, len(text) - free).end()
            if start < at:
                yield start, found.end()
                free = found.end()
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the regular forms by kind and start, in code points; those of different kinds may overlap."""
    if not _TRIGGER.search(text):
        return []
    spans = [("email", *span) for span in _emails(text)]
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def window_starts(text: str) -> list[int]:
    """Starts of overlapping windows that hold every digit and at sign with what stands around it."""
    starts, last = [], None
    for found in _TRIGGER.finditer(text):
        for start in range(max(0, found.start() // STRIDE - 1) * STRIDE, found.start() + 1, STRIDE):
            if last is None or start > last:
                starts.append(last := start)
    return starts


def _tags(length: int, spans: list[tuple[str, int, int]], at: int) -> list[int]:
    """Tag 0 outside spans, 1 + 2k where a span of kind k begins and 2 + 2k in the rest of it."""
    tags = [0] * length
    for kind, start, end in spans:
        for i in range(max(start, at), min(end, at + length)):
            tags[i - at] = 1 + 2 * KINDS.index(kind) + (i > start)
    return tags


def _without_country_code(text: str, tags: list[int]) -> tuple[str, list[int]]:
    """A training window with its phone numbers in national form, a form that the patterns miss."""
    begin, inside = 1 + 2 * KINDS.index("phone"), 2 + 2 * KINDS.index("phone")
    while (at := next((m.start() for m in re.finditer(r"\+[0-9]{1,3}\x20(?=[(0-9])", text) if tags[m.start()] == begin), None)) is not None:
        cut = text.index(" ", at) + 1
        text, tags = text[:at] + text[cut:], tags[:at] + tags[cut:]
        if at < len(tags) and tags[at] == inside:
            tags[at] = begin
    return text, tags


def _before_other_digits(text: str, tags: list[int]) -> tuple[str, list[int]]:
    """A training window with further digits after its first phone number, with which the patterns miss it."""
    begin, inside = 1 + 2 * KINDS.index("phone"), 2 + 2 * KINDS.index("phone")
    end = tags.index(begin) + 1
    while end < len(tags) and tags[end] == inside:
        end += 1
    more = " " + "".join(str(zlib.crc32(f"{text}{i}".encode()) % 10) for i in range(4 + zlib.crc32(text.encode()) % 14))
    return (text[:end] + more + text[end:])[:WINDOW], (tags[:end] + [0] * len(more) + tags[end:])[:WINDOW]


def fit_tagger(docs: DataFrame) -> Tagger | None:
    """Train on at most ``TRAINING_WINDOWS`` distinct windows of the corpus, chosen by hash; None if it has none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, tags = [], []
            for text in batch.column(0):
                text = text.as_py() or ""
                starts = window_starts(text)
                spans = pattern_spans(text) if starts else []
                for at in starts:
                    windows.append(text[at:at + WINDOW])
                    near = [s for s in spans if s[1] < at + WINDOW and s[2] > at]
                    tags.append(bytes(_tags(len(windows[-1]), near, at)))
            yield pa.RecordBatch.from_arrays([pa.array(windows, pa.string()), pa.array(tags, pa.binary())], ["window", "tags"])

    windows = docs.select("text").mapInArrow(run, "window string, tags binary")
    rows = windows.distinct().orderBy(F.xxhash64("window"), "window", "tags").limit(TRAINING_WINDOWS).collect()
    if not rows:
        return None
    texts = [(r["window"], list(r["tags"])) for r in rows]
    phones = [x for x in texts if 1 + 2 * KINDS.index("phone") in x[1]]
    texts += [_without_country_code(*x) for x in phones] + [_before_other_digits(*x) for x in phones]
    tags = np.zeros((len(texts), WINDOW), np.int64)
    for row, (_, own) in zip(tags, texts):
        row[:len(own)] = own
    return train(char_classes([t for t, _ in texts], WINDOW), tags, 1 + 2 * len(KINDS), EPOCHS)


def _plausible(whole: str, kind: str, start: int, end: int) -> bool:
    """Whether a span has its kind's form and doesn't begin or end within a number."""
    text, digits = whole[start:end], len(_digits(whole[start:end]))
    if any(pair.isdigit() and len(pair) == 2 for pair in (whole[max(0, start - 1):start + 1], whole[end - 1:end + 1])):
        return False
    return {"email": "@" in text.strip("@"), "ip": text.count(".") == 3 and 4 <= digits <= 12,
            "card": 16 <= digits <= 19 and passes_luhn(_digits(text)), "phone": 9 <= digits <= 15}[kind] and text == text.strip()


def _read_spans(tags: np.ndarray, first: int) -> Iterator[tuple[str, int, int]]:
    start = None
    for i, tag in enumerate([*tags, 0]):
        if start is not None and (tag == 0 or tag % 2 == 1 or (tag - 1) // 2 != kind):
            yield KINDS[kind], first + start, first + i
            start = None
        if tag and start is None and i < len(tags):
            start, kind = i, (int(tag) - 1) // 2


def tagged_spans(texts: list[str], model: Tagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the tagger finds in each whole text."""
    places = [(i, at) for i, text in enumerate(texts) for at in window_starts(text)]
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    run: list[np.ndarray] = []  # tags of touching windows of one text
    text = begin = last = -1

    def close() -> None:
        if run:
            found[text].extend(_read_spans(np.concatenate(run), begin))
            run.clear()

    for first in range(0, len(places), 1024):
        some = places[first:first + 1024]
        decoded = model.decode(char_classes([texts[i][at:at + WINDOW] for i, at in some], WINDOW))
        for (i, at), tags in zip(some, decoded):
            tags = tags[:len(texts[i]) - at]
            if i == text and at == last + STRIDE:
                # Both windows hold the overlap; each keeps the half that lies deeper in it.
                run[-1] = run[-1][:STRIDE + STRIDE // 2 if len(run) == 1 else STRIDE]
                run.append(tags[STRIDE // 2:])
            else:
                close()
                text, begin = i, at
                run.append(tags)
            last = at
    close()
    return [[s for s in spans if _plausible(text, *s)] for text, spans in zip(texts, found)]


def find_spans(texts: list[str], model: Tagger | None) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text by kind and start: those of the patterns, and the tagger's where they don't overlap them."""
    tagged = tagged_spans(texts, model) if model else [[] for _ in texts]
    out = []
    for text, more in zip(texts, tagged):
        sure = pattern_spans(text)
        added = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in sure)]
        out.append(sorted([(*s, True) for s in sure] + [(*s, False) for s in added], key=lambda s: (KINDS.index(s[0]), s[1])))
    return out


def with_personal_data(docs: DataFrame, model: Tagger | None, redact: bool = False) -> DataFrame:
    """Add ``spans`` to the documents, or with ``redact`` put ``[KIND]`` in the place of every span.

    Null texts have no spans and stay null; other columns pass through.
    """
    docs = docs if redact else docs.drop("spans")
    schema = docs.schema if redact else docs.select("*", F.lit(None).cast(SPANS).alias("spans")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            spans = find_spans([t or "" for t in texts], model)
            columns = dict(zip(batch.schema.names, batch.columns))
            if redact:
                columns["text"] = pa.array([redacted(t, s) if s else t for t, s in zip(texts, spans)], batch.column("text").type)
            else:
                columns["spans"] = pa.array([[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in own] for own in spans], pa.list_(
                    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())])))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.mapInArrow(run, schema)


def redacted(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span replaced by its kind; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
