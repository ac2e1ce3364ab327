"""Licence scan: phrases that name a licence, and text blocks that hold most of a licence notice.

Notices are found by an exact set-similarity join. A block (a line, or a paragraph between blank
lines) matches a template if it holds at least the threshold share of the template's distinct
words. Template words are ordered by how many documents of the corpus hold them, rarest first. A
block that lacks all of a template's first words, its prefix, can't reach the threshold, so only
blocks with a prefix word are looked at, and most documents have none. In a block that reaches it, the
words must also stand as close together as in the notice.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import map_texts, read_table, whole_text

#: Phrases that name a licence outright, and the label each gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Wording of common licence notices.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "gpl-2.0": ["licensed under the GNU General Public License, version 2"],
    "gpl-3.0": [
        "licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version.",
    ],
    "cc-by-4.0": ["Licensed under CC BY 4.0"],
    "cc-by-nc-4.0": ["Licensed under CC BY-NC 4.0"],
    "cc-by-sa-4.0": ["Licensed under CC BY-SA 4.0"],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
        "Released under the MIT License",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met"
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
THRESHOLD = 0.9

#: Bytes of a word: digits, letters (lower-cased) and all of a non-ASCII character; line ends stay.
_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 or b == 10 else 32 for b in range(256)
)
RESULTS = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "score double, blocks array<struct<template:string,first_word:bigint,n_words:bigint,containment:double>>"
)


def _plain(text: str) -> bytes:
    return text.encode().translate(_WORDS)


def word_frequencies(docs: DataFrame, words: frozenset[bytes], text_col: str = "text") -> dict[bytes, int]:
    """How many documents hold each of ``words``; the driver gets one number per word."""

    def count(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = dict.fromkeys(words, 0)
        for batch in rows:
            for text in batch.column(0).to_pylist():
                for word in words.intersection(_plain(text).split()):
                    totals[word] += 1
        yield pa.RecordBatch.from_pydict({"word": list(totals), "n": pa.array(totals.values(), pa.int64())})

    counts = docs.select(whole_text(F.col(text_col))).mapInArrow(count, "word binary, n bigint")
    found = {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: found.get(w, 0) for w in words}


class TemplateIndex:
    """Templates by the words of their prefixes, for joining blocks with them."""

    def __init__(self, templates: dict[str, list[str]], frequency: dict[bytes, int], threshold: float):
        self.rank = {w: i for i, w in enumerate(sorted(frequency, key=lambda w: (frequency[w], w)))}
        self.by_word: dict[bytes, list[tuple[int, int]]] = {}
        #: Label, distinct words, how many of them are needed, and in how many words of a block.
        self.templates: list[tuple[str, list[bytes], int, int]] = []
        for label, notices in templates.items():
            for notice in notices:
                words = sorted(set(_plain(notice).split()), key=self.rank.__getitem__)
                needed = math.ceil(threshold * len(words) - 1e-9)
                for position in range(len(words) - needed + 1):
                    self.by_word.setdefault(words[position], []).append((len(self.templates), position))
                room = math.ceil(len(_plain(notice).split()) / threshold - 1e-9)
                self.templates.append((label, words, needed, room))

    def join(self, block: list[bytes]) -> list[tuple[str, float]]:
        """Label and containment of the templates that the block meets.

        A template that lies wholly within another one met, as a licence's plain form does in a
        variant's, isn't named beside it unless it also has a place of its own.
        """
        held, found = set(block), []
        known = sorted(held.intersection(self.rank), key=self.rank.__getitem__)
        seen = set()
        for place, word in enumerate(known):
            for number, position in self.by_word.get(word, ()):
                label, words, needed, room = self.templates[number]
                # From here on, neither side has more words to share than it has left.
                if number in seen or min(len(words) - position, len(known) - place) < needed:
                    continue
                seen.add(number)
                shared = sum(w in held for w in words)
                if shared >= needed and (places := _close(block, set(words), needed, room)):
                    found.append((label, shared / len(words), set(words), places))
        return [(label, share) for label, share, words, places in found if _stands_alone(words, places, found)]


def _close(block: list[bytes], words: set[bytes], needed: int, room: int) -> list[tuple[int, int]]:
    """The shortest runs of at most ``room`` words that hold ``needed`` of ``words``, by first and last place."""
    runs, counts, start = [], Counter(), 0
    for end, word in enumerate(block):
        if word not in words:
            continue
        counts[word] += 1
        begin = start
        while len(counts) >= needed:
            if block[start] in words:
                counts[block[start]] -= 1
                if not counts[block[start]]:
                    del counts[block[start]]
            start += 1
        if start > begin and end - start + 2 <= room:
            runs.append((start - 1, end))
    return runs


def _stands_alone(words: set[bytes], places: list[tuple[int, int]], found: list[tuple]) -> bool:
    """Whether some place of a template isn't within one of a template that holds all its words."""
    around = [place for _, _, other, taken in found if words < other for place in taken]
    return any(not any(a <= start and end <= b for a, b in around) for start, end in places)


def _blocks(data: bytes) -> Iterator[tuple[int, list[bytes]]]:
    """Lines, and paragraphs of several lines, each with the number of its first word."""
    start = 0
    for paragraph in data.split(b"\n\n"):
        first = start
        lines = [line.split() for line in paragraph.split(b"\n")]
        for line in lines:
            yield start, line
            start += len(line)
        if len(lines) > 1:
            yield first, [w for line in lines for w in line]


def _places(words: list[bytes], phrase: list[bytes]) -> list[int]:
    found, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return found
        if words[at : at + len(phrase)] == phrase:
            found.append(at)


def license_scan(
    docs: DataFrame,
    templates: dict[str, list[str]] | None = None,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Licences of each document: named phrases, and blocks that meet a template.

    Returns doc_id; n_words; n_base, first_word and last_word, the count and the smallest and largest
    place of named phrases; base_labels, and labels with those of the templates; score, the best
    containment (1 for a named phrase, 0 without a finding); and blocks, every block and template
    that meet. A null or empty text has no words and no findings; its places are null. Repeated rows
    are scanned each for itself.
    """
    templates = templates or TEMPLATES
    vocabulary = frozenset(w for notices in templates.values() for n in notices for w in _plain(n).split())
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary, text_col), threshold)
    phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]

    def scan(texts: list[str]) -> dict[str, list]:
        rows = [_scan(_plain(text), phrases, index) for text in texts]
        names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "blocks"]
        return dict(zip(names, map(list, zip(*rows)), strict=True)) if rows else {n: [] for n in names}

    return map_texts(docs, ["doc_id"], RESULTS, scan, text_col)


def _scan(data: bytes, phrases: list[tuple[list[bytes], str]], index: TemplateIndex) -> tuple:
    words = data.split()
    places, named, blocks = [], set(), []
    for phrase, label in phrases:
        if found := _places(words, phrase):
            places += found
            named.add(label)
    if not index.by_word.keys().isdisjoint(words):
        for start, block in _blocks(data):
            for label, share in index.join(block):
                blocks.append({"template": label, "first_word": start, "n_words": len(block), "containment": share})
    labels = named | {b["template"] for b in blocks}
    score = max([1.0 if named else 0.0, *(b["containment"] for b in blocks)])
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(named)), ",".join(sorted(labels)), score, blocks


def run_license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Scans every document for licence phrases and notices."""
    return license_scan(read_table(spark, folder, "documents")).drop("blocks")
