"""Finds benchmark questions in documents, also where their numbers, names or units were changed.

Questions and documents are brought to templates: a number becomes the placeholder <number>, a unit
behind a number <unit>, and a capitalised word inside a sentence <name>. Windows of five template
words are joined by hash. A document holds a question if it has at least 80 % of the question's
windows and the slots agree: wherever a value of the question stands again, the document, too, must
repeat the value it has put in its place. As capitals tell names only in ordinary writing, lower-cased
words are compared too, with numbers and units alone as slots. Slots needn't agree where 80 % of the
windows stand word for word.

Questions that are too short for a window, or hold little but numbers, have no template to tell them by.
They are found word for word, in any case of letters, and those without a window only where they stand
as sentences of their own.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import RunTables, read_table, shared_by_tasks, whole_text

WINDOW = 5
LEAST_SHARE = 0.8
#: Questions in one block, whose windows are sent to every task; more blocks take more passes.
BLOCK_ITEMS = 50_000
FEWEST_WORDS = 2  # of a window's template words, so many must be words of the text

UNITS = frozenset(
    "mm cm m km in ft yd mi miles mile mg g kg t lb lbs oz pounds ounces grams ml cl l litres liters gallons s sec "
    "seconds min minutes h hours days weeks months years mph kmh percent euros dollars cents usd eur degrees".split()
)
TOKEN = re.compile(r"\d+(?:[.,]\d+)*|[^\W\d_]+|[.!?:\n]")
MARKS = frozenset(".!?:\n")
_MIX = np.uint64(0x9E3779B97F4A7C15)
_WORD, _CAPITAL, _NUMBER, _UNIT, _MARK = range(5)
#: Distinct words whose hash and kind a task remembers.
REMEMBERED_WORDS = 1_000_000
#: Texts whose words a task holds at once.
READ_TOGETHER = 64


_hash = xxhash.xxh3_64_intdigest
_NAME_HASH, _NUMBER_HASH, _UNIT_HASH = (np.uint64(_hash(f"<{kind}>")) for kind in ("name", "number", "unit"))


class Form(NamedTuple):
    """Texts as template words: for each its token's number, its hash and whether it is a slot."""

    kept: np.ndarray
    hashes: np.ndarray
    slots: np.ndarray


class Templates:
    """Turns texts into template words."""

    def __init__(self):
        self.known: dict[str, int] = {}
        self.hash_table, self.kind_table, self.small_table = np.empty(0, np.uint64), np.empty(0, np.int8), np.empty(0, bool)

    def _learn(self, words: list[str]) -> None:
        lower = [word.lower() for word in words]
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words)), strict=True))
        kinds = [
            _MARK if word in MARKS else _NUMBER if word[0].isdigit() else _WORD if word[0] == low[0] else _CAPITAL
            for word, low in zip(words, lower, strict=True)
        ]
        kinds = [_UNIT if low in UNITS else kind for low, kind in zip(lower, kinds, strict=True)]
        hashes = np.fromiter(map(_hash, lower), np.uint64, len(words))
        small = np.fromiter((word != word.upper() for word in words), bool, len(words))
        self.hash_table = np.concatenate([self.hash_table, hashes])
        self.kind_table = np.concatenate([self.kind_table, np.array(kinds, np.int8)])
        self.small_table = np.concatenate([self.small_table, small])

    def read(self, texts: list[str]) -> tuple[list[str], np.ndarray, Form, Form, Form]:
        """The tokens of all texts, where each text ends in them, and their forms.

        The first form has names, numbers and units as slots, the second numbers and units, the third none.
        """
        found = [TOKEN.findall(text) for text in texts]
        ends = np.cumsum([len(words) for words in found])
        tokens = list(chain.from_iterable(found))
        if len(self.known) > REMEMBERED_WORDS:
            self.__init__()
        if new := set(tokens).difference(self.known):
            self._learn(list(new))
        if not tokens:
            none = Form(np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, bool))
            return tokens, ends, none, none, none
        places = np.fromiter(map(self.known.__getitem__, tokens), np.int32, len(tokens))
        hashes, kinds = self.hash_table[places], self.kind_table[places]
        marks = kinds == _MARK
        opens = np.concatenate([[True], marks[:-1]])
        opens[ends[ends < len(tokens)]] = True
        number = kinds == _NUMBER
        unit = (kinds == _UNIT) & ~opens
        unit[1:] &= number[:-1]
        kept = np.flatnonzero(~marks)
        literal = Form(kept, hashes[kept], np.zeros(len(kept), bool))
        hashes[number], hashes[unit] = _NUMBER_HASH, _UNIT_HASH
        name = (kinds == _CAPITAL) & ~opens
        # In a sentence all in capitals, they don't tell names.
        sentences = np.flatnonzero(opens)
        loud = ~np.logical_or.reduceat(self.small_table[places], sentences)
        name &= ~np.repeat(loud, np.diff(sentences, append=len(tokens)))
        plain = Form(kept, hashes[kept], (number | unit)[kept])
        hashes[name] = _NAME_HASH
        # Names of several words are one slot.
        firsts = np.flatnonzero(~marks & ~(name & np.concatenate([[False], name[:-1]])))
        return tokens, ends, Form(firsts, hashes[firsts], (name | number | unit)[firsts]), plain, literal


def value_at(tokens: list[str], kept: np.ndarray, at: int) -> tuple[str, ...]:
    """What stands in the place of a template word: one word, or all words of a name."""
    end = kept[at + 1] if at + 1 < len(kept) else len(tokens)
    return tuple(word.lower() for word in tokens[kept[at] : end] if word not in MARKS)


def window_hashes(hashes: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """A hash of each run of ``size`` template words."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = (total ^ hashes[i : i + n]) * _MIX
        total ^= total >> np.uint64(31)
    return total


class Windows:
    """The windows of a block of questions in one form."""

    def __init__(self, questions: list[tuple[list[str], Form]]):
        self.windows: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.words: list[list[tuple[str, ...]]] = []
        #: By value, the places where a question has it: as a slot, and as a name that opens a sentence.
        self.values: list[dict[tuple[str, ...], tuple[list[int], list[int]]]] = []
        self.needed: list[int] = []
        for number, (tokens, (kept, hashes, slots)) in enumerate(questions):
            words = [value_at(tokens, kept, i) for i in range(len(kept))]
            values = {words[i]: ([], []) for i in np.flatnonzero(slots)}
            for i, word in enumerate(words):
                if word in values:
                    values[word][0 if slots[i] else 1].append(i)
            self.words.append(words)
            self.values.append(values)
            told = [i for i in range(len(kept) - WINDOW + 1) if WINDOW - slots[i : i + WINDOW].sum() >= FEWEST_WORDS]
            self.needed.append(len(told))
            found = window_hashes(hashes)
            for i in told:
                self.windows[int(found[i])].append((number, i))
            if told and told[0] == 0 and not slots[0] and tokens[kept[0]][0].isupper():
                # Inside another sentence, the question's first word looks like a name.
                as_name = np.concatenate([[_NAME_HASH], hashes[1:WINDOW]])
                self.windows[int(window_hashes(as_name)[0])].append((number, 0))
        # A look into this table rules out nearly all windows of a document.
        self.bits = max(16, 4 + len(self.windows).bit_length())
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[np.array(list(self.windows), np.uint64) >> np.uint64(64 - self.bits)] = True

    def search(self, tokens: list[str], ends: np.ndarray, form: Form) -> Iterator[tuple[int, int, float, int]]:
        """Text, question, share of its windows and number of changed slots for each question that a text holds."""
        found = window_hashes(form.hashes)
        hits = np.flatnonzero(self.maybe[found >> np.uint64(64 - self.bits)])
        text_of = np.searchsorted(ends, form.kept[hits], side="right")
        whole = text_of == np.searchsorted(ends, form.kept[hits + WINDOW - 1], side="right")
        places = defaultdict(lambda: defaultdict(list))
        for at, text in zip(hits[whole].tolist(), text_of[whole].tolist(), strict=True):
            for number, i in self.windows.get(int(found[at]), ()):
                places[text, number][i].append(at)
        for (text, number), matched in places.items():
            if (share := len(matched) / self.needed[number]) < LEAST_SHARE:
                continue
            read = partial(value_at, tokens, form.kept)
            begin = ends[text - 1] if text else 0

            def opener(at: int, begin: int = begin) -> tuple[str, ...]:
                """The word at a place if it may be a name that opens a sentence."""
                token = form.kept[at] if at >= 0 else -1
                opens = token >= begin and (token == begin or tokens[token - 1] in MARKS)
                return read(at) if opens and tokens[token][0].isupper() else ()

            changed, agree = self._compare(number, matched, read, opener)
            if agree or self._literal(number, matched, read) >= LEAST_SHARE * self.needed[number]:
                yield text, number, share, changed

    def _literal(self, number: int, matched: dict[int, list[int]], read) -> int:
        """Number of the question's windows that the text has word for word."""
        words = self.words[number]
        return sum(any(all(read(at + k) == words[i + k] for k in range(WINDOW)) for at in all_at) for i, all_at in matched.items())

    def _compare(self, number: int, matched: dict[int, list[int]], read, opener) -> tuple[int, bool]:
        """Number of question values that the text replaces, and whether it is consistent about them.

        Words may be added or missing, so each matched window is taken where it stands. The text may hold
        the question more than once; the place that agrees best counts.
        """
        shifts = Counter(at - i for i, all_at in matched.items() for at in all_at)
        best = (True, len(self.values[number]) + 1)
        for shift, _ in shifts.most_common():
            placed = {i: _nearest(all_at, i + shift) for i, all_at in matched.items()}
            close = {i: at for i, at in placed.items() if abs(at - i - shift) <= len(self.words[number])}
            if len(close) >= LEAST_SHARE * self.needed[number]:
                placed = close
            disagree, changed = False, 0
            for value, (slots, openers) in self.values[number].items():
                put = [{w for k in range(WINDOW) if i - k in placed for w in read(placed[i - k] + k)} for i in slots + openers]
                # A changed name that opens a sentence is in no matched window, but right before one.
                put += [set(opener(placed[i + 1] - 1)) for i in openers if i + 1 in placed]
                put = [words for words in put if words]
                common = set.intersection(*put) if put else set(value)
                disagree |= not common
                changed += not common.issuperset(value)
            best = min(best, (disagree, changed))
            if best == (False, 0):
                break
        return best[1], not best[0]


def _nearest(places: list[int], to: int) -> int:
    """The nearest of sorted places."""
    at = bisect_left(places, to)
    return min(places[max(0, at - 1) : at + 1], key=lambda place: abs(place - to))


class Runs:
    """Questions without a usable window, which are found as whole runs of words."""

    def __init__(self, questions: dict[int, tuple[list[str], Form]]):
        #: By the length and hash of a run's first words: its question, words, and whether it must be a sentence.
        self.runs: dict[int, dict[int, list[tuple[int, list[str], bool]]]] = defaultdict(lambda: defaultdict(list))
        for number, (tokens, form) in questions.items():
            words = [tokens[at].lower() for at in form.kept]
            if words:
                size = min(len(words), WINDOW)
                self.runs[size][int(window_hashes(form.hashes, size)[0])].append((number, words, len(words) < WINDOW))

    def search(self, tokens: list[str], ends: np.ndarray, form: Form) -> Iterator[tuple[int, int]]:
        """Text and question for each run found."""
        kept = form.kept
        for size, runs in self.runs.items():
            found = window_hashes(form.hashes, size)
            for at in np.flatnonzero(np.isin(found, np.array(list(runs), np.uint64))):
                text = int(np.searchsorted(ends, kept[at], side="right"))
                begin, end = (ends[text - 1] if text else 0), ends[text]
                for number, words, sentence in runs[int(found[at])]:
                    places = kept[at : at + len(words)]
                    if len(places) < len(words) or places[-1] >= end or [tokens[i].lower() for i in places] != words:
                        continue
                    before, after = places[0] - 1, places[-1] + 1
                    if not sentence or (before < begin or tokens[before] in MARKS) and (after >= end or tokens[after] in MARKS):
                        yield text, number


class Questions:
    """A block of questions, to be found by their templates or, in any case of letters, by their words."""

    def __init__(self, items: list[tuple[int, str]]):
        self.item_ids = [item_id for item_id, _ in items]
        read = [Templates().read([text]) for _, text in items]
        self.forms = [Windows([(tokens, forms[k]) for tokens, _, *forms in read]) for k in (0, 1)]
        # Where all words but the names are slots, the second form can still have windows.
        bare = [i for i in range(len(items)) if not any(windows.needed[i] for windows in self.forms)]
        self.runs = Runs({i: (read[i][0], read[i][-1]) for i in bare})

    def search(self, tokens: list[str], ends: np.ndarray, *forms: Form) -> Iterator[tuple[int, tuple[int, float, int]]]:
        """Each text that holds a question, with the item, the share of its windows and the number of changed slots."""
        *forms, literal = forms
        best = {found: (1.0, 0) for found in self.runs.search(tokens, ends, literal)}
        for windows, form in zip(self.forms, forms, strict=True):
            for text, number, share, changed in windows.search(tokens, ends, form):
                best[text, number] = max(best.get((text, number), (0.0, 0)), (share, -changed))
        for (text, number), (share, unchanged) in sorted(best.items()):
            yield text, (self.item_ids[number], share, -unchanged)


def contaminated(docs: DataFrame, benchmark: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Pairs of a document and a benchmark question that it holds.

    Returns doc_id, item_id, share (of the question's windows) and changed_slots (values replaced by
    others). Documents that hold no question have no row. Null and empty texts hold nothing, and
    questions without words are in no document. Repeated documents give repeated rows, repeated
    questions under one id count once.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), whole_text(F.col("text")).alias("text"))
    items = items.distinct()
    texts = docs.select(F.col("doc_id"), whole_text(F.col("text")).alias("text"))
    schema = texts.select("doc_id", *[F.lit(None).cast(t).alias(n) for n, t in _FOUND.items()]).schema
    blocks, tables = -(-items.count() // block_items), RunTables(docs.sparkSession, "contaminated")
    result = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        questions = Questions([(r.item_id, r.text) for r in own.collect()])
        found = texts.mapInArrow(_searcher(questions), schema)
        if blocks == 1:
            return found
        # Written now, so that the driver holds the questions of one block at a time.
        result = result.unionByName(tables.keep(found))
    return result


_FOUND = {"item_id": "bigint", "share": "double", "changed_slots": "int"}


def _searcher(questions: Questions):
    def search(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = shared_by_tasks("templates", Templates)
        for batch in rows:
            doc_rows, found = [], []
            for start in range(0, len(batch), READ_TOGETHER):
                texts = batch.column(1).slice(start, READ_TOGETHER).to_pylist()
                for text, match in questions.search(*templates.read(texts)):
                    doc_rows.append(start + text)
                    found.append(match)
            columns = list(zip(*found)) or [(), (), ()]
            kinds = (pa.int64(), pa.float64(), pa.int32())
            arrays = [batch.column(0).take(pa.array(doc_rows, pa.int64()))]
            arrays += [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", *_FOUND])

    return search


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, all columns, that hold no benchmark question. A null doc_id is kept."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("_held")).distinct()
    found = RunTables(docs.sparkSession, "contaminated").keep(found)
    return docs.join(found, F.col("doc_id") == F.col("_held"), "left_anti")


def run_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark question that a document holds."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
