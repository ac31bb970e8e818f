"""Fuzzy search for short license notices in whole texts.

A notice may be misspelled by a few edits. Cut into one piece more than the
edits allowed, at least one piece must stand in the text unchanged, so exact
search for the pieces finds every candidate. Only around those does the `regex`
library match the notice with bounded errors.

Notices are compared as lower-cased words with one space between them, so case,
punctuation and line breaks don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tables import documents, map_texts
from lakeshore.llm.tokens import ALPHANUMERIC_LOWER

SPANS = (
    "n_words long, spans array<struct<label: string, notice: string, edits: int, "
    "first_word: long, words: int, start: long, stop: long>>"
)


@dataclass(frozen=True)
class Notice:
    """A notice's words, the label they stand for, and the edits they may have.

    Words of up to three letters must stand unchanged: an edit makes another
    word of them.
    """

    label: str
    words: str
    edits: int
    pieces: list[tuple[int, bytes]] = field(init=False)

    def __post_init__(self) -> None:
        phrase = self.words.encode()
        cuts = [len(phrase) * i // (self.edits + 1) for i in range(self.edits + 2)]
        object.__setattr__(self, "pieces", [(a, phrase[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)])

    def pattern(self) -> regex.Pattern:
        return regex.compile(rb"(?e)(?<= )(?:%b){e<=%d}(?= )" % (regex.escape(self.words.encode()), self.edits))


NOTICES = [
    Notice("gpl", "gnu general public license", 3),
    Notice("apache", "apache license", 2),
    Notice("cc-by", "cc by", 0),
    Notice("mit", "mit license", 1),
    Notice("lgpl", "gnu lesser general public license", 3),
    Notice("mpl", "mozilla public license", 2),
    Notice("bsd", "bsd license", 1),
    Notice("cc-by", "creative commons attribution", 3),
    Notice("all-rights-reserved", "all rights reserved", 2),
    # Opening words of the notices that files carry.
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", 3),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose", 3),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification", 3),
    Notice("apache", "licensed under the apache license version 2 0", 2),
    Notice("gpl", "under the terms of the gnu general public license as published", 3),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published", 3),
    Notice("mpl", "subject to the terms of the mozilla public license v 2 0", 3),
    Notice("cc0", "has dedicated the work to the public domain", 2),
    # SPDX tags are written by tools. Only their first words may be misspelled, as all names but two are short.
    Notice("mit", "spdx license identifier mit", 2),
    Notice("isc", "spdx license identifier isc", 2),
    Notice("bsd", "spdx license identifier bsd", 2),
    Notice("gpl", "spdx license identifier gpl", 2),
    Notice("mpl", "spdx license identifier mpl", 2),
    Notice("cc0", "spdx license identifier cc0", 2),
    Notice("lgpl", "spdx license identifier lgpl", 0),
    Notice("apache", "spdx license identifier apache", 2),
]

# Notices whose unchanged occurrences are counted as places of their own.
COMMON = ["gnu general public license", "apache license", "cc by", "mit license"]

TO_WORDS = bytes(32 if b in ALPHANUMERIC_LOWER.separators else b + 32 * (65 <= b <= 90) for b in range(256))


def regions(text: bytes, notice: Notice) -> Iterator[tuple[int, int]]:
    """Stretches of the text where an unchanged piece leaves room for the notice."""
    found = []
    for offset, piece in notice.pieces:
        at = text.find(piece)
        while at >= 0:
            start = at - offset - notice.edits - 1
            found.append((max(0, start), min(len(text), start + len(notice.words) + 2 * notice.edits + 2)))
            at = text.find(piece, at + 1)
    found.sort()
    start = stop = -1
    for a, b in found:
        if a > stop:
            if stop >= 0:
                yield start, stop
            start = a
        stop = max(stop, b)
    if stop >= 0:
        yield start, stop


def occurrences(text: bytes, notice: Notice, pattern: regex.Pattern) -> Iterator[tuple[int, int, int]]:
    """Start, stop and edits of each occurrence, unchanged ones first in every region."""
    phrase = notice.words.encode()
    short = {w for w in phrase.split() if len(w) <= 3}
    for start, stop in regions(text, notice):
        part = bytearray(text[start:stop])
        at = part.find(b" %b " % phrase)
        while at >= 0:
            yield start + at + 1, start + at + 1 + len(phrase), 0
            part[at + 1 : at + 1 + len(phrase)] = bytes(len(phrase))
            at = part.find(b" %b " % phrase, at + 1)
        if notice.edits:
            for m in pattern.finditer(bytes(part)):
                if short <= set(m.group().split()) and 0 not in m.group():
                    yield start + m.start(), start + m.end(), sum(m.fuzzy_counts)


def scan(df: DataFrame, notices: list[Notice] = NOTICES, text: str = "text") -> DataFrame:
    """Replace the text by `n_words` and `spans`, the notices found in it.

    A span gives the notice, its label and edits, its words (counted from 0)
    and its characters in the text as it was given. A null text has no words.
    """

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        patterns = [n.pattern() for n in notices]
        counts, spans = [], []
        for raw in texts:
            words = (raw or b"").translate(TO_WORDS).split()
            plain = b" %b " % b" ".join(words)
            found = [
                (start, stop, notice, edits)
                for notice, pattern in zip(notices, patterns, strict=True)
                for start, stop, edits in occurrences(plain, notice, pattern)
            ]
            counts.append(len(words))
            spans.append(list(_located(raw, plain, sorted(found, key=lambda f: f[:2]))) if found else [])
        return {"n_words": counts, "spans": spans}

    return map_texts(df, text, SPANS, rows)


def _located(raw: bytes, plain: bytes, found: list[tuple[int, int, Notice, int]]) -> Iterator[dict[str, object]]:
    """Occurrences with their places as words and as characters of the original text."""
    chars = np.frombuffer(raw, np.uint8)
    inside = np.concatenate(([False], ALPHANUMERIC_LOWER.values[chars] != 0, [False]))
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    stops = np.flatnonzero(inside[:-1] & ~inside[1:])
    characters = np.concatenate(([0], np.cumsum(chars & 0xC0 != 0x80)))
    word = at = 0
    for start, stop, notice, edits in found:
        word += plain.count(b" ", at, start)
        at = start
        n = plain.count(b" ", start, stop) + 1
        yield {
            "label": notice.label,
            "notice": notice.words,
            "edits": edits,
            "first_word": word - 1,
            "words": n,
            "start": int(characters[starts[word - 1]]),
            "stop": int(characters[stops[word + n - 2]]),
        }


def joined_labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Summarise the license notices of every document.

    `n_base`, `first_word`, `last_word` and `base_labels` tell of unchanged
    occurrences of the common notices; `labels` also has those found with edits
    and the other notices. `score` is the share of letters that the best
    occurrence has right, 0 without any. `spans` lists all occurrences.
    """
    found = scan(documents(spark, root).select("doc_id", "text"))
    common = F.filter("spans", lambda s: (s["edits"] == 0) & s["notice"].isin(COMMON))
    right = F.transform("spans", lambda s: 1 - s["edits"] / F.length(s["notice"]))
    return found.withColumn("common", common).select(
        "doc_id",
        "n_words",
        F.size("common").cast("long").alias("n_base"),
        F.array_min("common.first_word").alias("first_word"),
        F.array_max("common.first_word").alias("last_word"),
        joined_labels(F.col("common")).alias("base_labels"),
        joined_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"),
        "spans",
    )
