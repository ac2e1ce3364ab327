"""Language of every word, and of every document, by a linear-chain conditional random field.

A word speaks for a language by its letter n-grams, its first and last letters and, for words seen in
training, by itself; neighbouring words speak for each other by learned transitions. The
forward-backward algorithm turns both into the probability of each language for each word, so words
in a passage of another language get that language. A document has the language with most of its
words' probability.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import fold, map_texts, read_table, shared_by_tasks

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
FEATURE_BITS = 17
#: Distinct words whose scores a task remembers.
REMEMBERED_WORDS = 300_000
#: Words of one step of the chain's blocks, and characters read together.
BLOCK_WORDS = 64
CHARS_AT_ONCE = 1_500_000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` of features by language, and the factors of going from one language to another."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray


def word_features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words, and for each the number of its word."""
    marked = [f"^{w}$" for w in words]
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4").astype(np.uint64)
    ends = np.cumsum(sizes)
    starts, owner = ends - sizes, np.repeat(np.arange(len(words)), sizes)
    found, owners = [], []
    for n in (2, 3):
        at = np.flatnonzero(np.arange(len(codes)) + n <= ends[owner])
        found.append(sum(codes[at + i] * _ODD[i] for i in range(n)) + np.uint64(n))
        owners.append(owner[at])
    # The first and last four signs, the mark among them, are affixes; short words give what they have.
    steps = np.minimum(np.arange(4)[:, None], sizes - 1)
    for kind, places in ((5, starts + steps), (6, ends - 1 - steps)):
        found.append((codes[places] * _ODD[:, None]).sum(axis=0) + np.uint64(kind))
        owners.append(np.arange(len(words)))
    position = (np.arange(len(codes)) - starts[owner]).astype(np.uint64)
    signs = (codes + _ODD[0]) * (position * np.uint64(2) + np.uint64(1)) * _ODD[1]
    found.append(np.add.reduceat(signs ^ (signs >> np.uint64(31)), starts))
    owners.append(np.arange(len(words)))
    numbers = np.concatenate(found)
    numbers = ((numbers ^ (numbers >> np.uint64(32))) * _ODD[2]) >> np.uint64(64 - FEATURE_BITS)
    return numbers.astype(np.int64), np.concatenate(owners)


def _word_scores(weights: np.ndarray, numbers: np.ndarray, owners: np.ndarray, n_words: int) -> np.ndarray:
    return np.stack([np.bincount(owners, w[numbers], n_words) for w in weights.T], axis=1)


def posteriors(
    factors: np.ndarray, transitions: np.ndarray, lengths: np.ndarray, moves: np.ndarray | None = None
) -> np.ndarray:
    """Probability of each language for each word of several texts, by the forward-backward algorithm.

    ``factors`` (words, languages) holds the texts' words one after the other. Texts are cut into blocks
    and all blocks take each step together: first every block's total effect, from these the state at
    its ends, then the words inside. The expected number of moves from each language to each other
    inside blocks is added to ``moves``.
    """
    k = factors.shape[1]
    blocks = -(-lengths // BLOCK_WORDS)
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(len(factors)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows, columns = np.repeat(first_block, lengths) + within // BLOCK_WORDS, within % BLOCK_WORDS
    n, steps = int(blocks.sum()), min(BLOCK_WORDS, int(lengths.max(initial=0)))
    table = np.zeros((steps, n, k), np.float32)
    table[columns, rows] = factors
    size = np.bincount(rows, minlength=n)

    # Blocks but the last of a text are full; the longest come first, so that each step takes a slice.
    order = np.argsort(-size, kind="stable")
    table, active = table[:, order], np.searchsorted(-size[order], -np.arange(1, steps + 1), side="right")
    effect = np.tile(np.eye(k, dtype=np.float32), (n, 1, 1))
    for t in range(steps):
        a = active[t]
        moved = (effect[:a].reshape(-1, k) @ transitions).reshape(a, k, k) * table[t, :a, None]
        effect[:a] = moved / moved.sum(axis=(1, 2), keepdims=True)

    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    forward = np.full((n, k), 1 / k, np.float32)
    backward = np.ones((n, k), np.float32)
    for i in range(int(blocks.max(initial=0)) - 1):
        here = first_block[blocks > i + 1] + i
        at = place[here]
        state = np.einsum("nk,nkj->nj", forward[at], effect[at])
        forward[place[here + 1]] = state / state.sum(axis=1, keepdims=True)
        here = (first_block + blocks - 1 - i)[blocks > i + 1]
        state = np.einsum("nkj,nj->nk", effect[place[here]], backward[place[here]])
        backward[place[here - 1]] = state / state.sum(axis=1, keepdims=True)

    ahead = np.empty_like(table)
    for t in range(steps):
        a = active[t]
        state = (forward[:a] @ transitions) * table[t, :a]
        forward[:a] = ahead[t, :a] = state / state.sum(axis=1, keepdims=True)
    for t in reversed(range(steps)):
        a = active[t]
        onward = backward[:a] * table[t, :a]
        if moves is not None and t:
            pairs = ahead[t - 1, :a, :, None] * transitions * onward[:, None, :]
            moves += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        state = onward @ transitions.T
        ahead[t, :a] *= backward[:a]
        backward[:a] = state / state.sum(axis=1, keepdims=True)
    found = ahead[columns, place[rows]]
    return found / found.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame, per_language: int = 400, window_chars: int = 1500, steps: int = 60, seed: int = 7
) -> LanguageModel:
    """Learns features and transitions from documents with a language.

    About ``per_language`` documents of each language, drawn by the hash of their id, give one window of
    ``window_chars`` characters each. Windows of different languages are joined into sequences that
    switch between them, on which the field's likelihood is maximised. Null languages and texts are
    left out; without any document the model knows no language.
    """
    named = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text")).dropna(subset=["lang", "text"])
    counts = {r.lang: r["count"] for r in named.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel((), np.zeros((1 << FEATURE_BITS, 0), np.float32), np.zeros((0, 0), np.float32))
    languages = tuple(sorted(counts))
    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, per_language / counts[l]))])
    drawn = named.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < F.element_at(share, F.col("lang")) * 1_000_003)
    begin = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - window_chars, F.lit(1))).cast("int") + 1
    windows = drawn.select("lang", F.substring("text", begin, F.lit(window_chars)).alias("window")).collect()
    words = {l: [] for l in languages}
    for row in sorted(windows):
        words[row.lang] += WORD.findall(row.window.lower())
    return _fit(languages, words, steps, np.random.default_rng(seed))


def _fit(languages: tuple[str, ...], words: dict[str, list[str]], steps: int, rng: np.random.Generator) -> LanguageModel:
    """Gradient ascent (Adam) on sequences of ``BLOCK_WORDS`` words, half of which switch language."""
    k, sequences, labels = len(languages), [], []
    for l, language in enumerate(languages):
        for at in range(0, len(words[language]) - BLOCK_WORDS + 1, BLOCK_WORDS):
            sequence, label = words[language][at : at + BLOCK_WORDS], np.full(BLOCK_WORDS, l)
            other = int(rng.integers(k))
            if rng.random() < 0.5 and len(words[languages[other]]) > BLOCK_WORDS:
                a, b = np.sort(rng.integers(0, BLOCK_WORDS + 1, 2))
                begin = int(rng.integers(len(words[languages[other]]) - BLOCK_WORDS))
                sequence = sequence[:a] + words[languages[other]][begin : begin + b - a] + sequence[b:]
                label[a:b] = other
            sequences.append(sequence)
            labels.append(label)
    weights, moves = np.zeros((1 << FEATURE_BITS, k)), np.log(np.full((k, k), 0.02) + np.eye(k))
    if not sequences:
        return LanguageModel(languages, weights.astype(np.float32), np.exp(moves).astype(np.float32))
    distinct, numbers = np.unique(np.array([w for s in sequences for w in s], object), return_inverse=True)
    features, owners = word_features(list(distinct))
    truth = np.eye(k)[np.concatenate(labels)]
    lengths = np.full(len(sequences), BLOCK_WORDS)
    momentum, scale = [np.zeros_like(weights), np.zeros_like(moves)], [np.zeros_like(weights), np.zeros_like(moves)]
    after = np.flatnonzero(np.arange(len(truth)) % BLOCK_WORDS)
    true_moves = truth[after - 1].T @ truth[after]
    for step in range(1, steps + 1):
        scores = _word_scores(weights, features, owners, len(distinct))[numbers]
        factors = np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32) + 1e-12
        transitions = np.exp(moves).astype(np.float32)
        expected = np.zeros((k, k))
        miss = truth - posteriors(factors, transitions, lengths, expected)
        by_word = np.stack([np.bincount(numbers, m, len(distinct)) for m in miss.T], axis=1)
        up = np.stack([np.bincount(features, g[owners], len(weights)) for g in by_word.T], axis=1) - 1e-3 * weights
        moved = true_moves - expected
        for i, (value, gradient) in enumerate(((weights, up), (moves, moved))):
            momentum[i] = 0.9 * momentum[i] + 0.1 * gradient
            scale[i] = 0.99 * scale[i] + 0.01 * gradient**2
            value += 0.1 * (momentum[i] / (1 - 0.9**step)) / (np.sqrt(scale[i] / (1 - 0.99**step)) + 1e-3)
    return LanguageModel(languages, weights.astype(np.float32), np.exp(moves - moves.max()).astype(np.float32))


class Labeller:
    """Applies a model to batches of texts; remembers the scores of words seen before."""

    def __init__(self, model: LanguageModel):
        self.model, self.known = model, {}
        self.factors = np.empty((0, len(model.languages)), np.float32)

    def words(self, texts: list[str]) -> tuple[list[list[str]], np.ndarray]:
        """Each text's words, and the language probabilities of all these words in a row."""
        words = [WORD.findall(text.lower()) for text in texts]
        if not self.model.languages:
            return words, np.zeros((sum(map(len, words)), 0), np.float32)
        if len(self.known) > REMEMBERED_WORDS:
            self.known, self.factors = {}, self.factors[:0]
        if new := list(set().union(*words).difference(self.known)):
            scores = _word_scores(self.model.weights, *word_features(new), len(new))
            factors = np.exp(scores - scores.max(axis=1, keepdims=True)) + 1e-12
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.factors = np.concatenate([self.factors, factors.astype(np.float32)])
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        places = np.fromiter((self.known[w] for some in words for w in some), np.int64, int(lengths.sum()))
        return words, posteriors(self.factors[places], self.model.transitions, lengths)

    def documents(self, texts: list[str]) -> dict[str, list]:
        out: dict[str, list] = {"lang_pred": [], "score": []}
        for some in _portions(texts):
            words, found = self.words(some)
            end = 0
            for text, own in zip(some, words, strict=True):
                begin, end = end, end + len(own)
                if not self.model.languages or not own or not _has_letter(own):
                    lang, score = UNKNOWN, 0.0
                else:
                    shares = found[begin:end].mean(axis=0)
                    lang, score = self.model.languages[int(shares.argmax())], min(1.0, float(shares.max()))
                out["lang_pred"].append(lang)
                out["score"].append(score)
        return out

    def runs(self, texts: list[str]) -> dict[str, list]:
        out = []
        for some in _portions(texts):
            words, found = self.words(some)
            labels, end = found.argmax(axis=1) if self.model.languages else np.zeros(len(found), int), 0
            for own in words:
                begin, end = end, end + len(own)
                label = labels[begin:end]
                cuts = [0, *(np.flatnonzero(np.diff(label)) + 1).tolist(), len(label)] if len(label) else [0]
                names = self.model.languages or (UNKNOWN,)
                out.append([{"lang": names[label[a]], "first_word": a, "n_words": b - a} for a, b in zip(cuts, cuts[1:])])
        return {"runs": out}


def _has_letter(words: list[str]) -> bool:
    return any(map(str.isalpha, words)) or any(c.isalpha() for word in words for c in word)


def _portions(texts: list[str]):
    """Runs of texts of about ``CHARS_AT_ONCE`` characters, or a single longer text."""
    begin = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= CHARS_AT_ONCE:
            yield texts[begin : i + 1]
            begin, size = i + 1, 0
    if begin < len(texts):
        yield texts[begin:]


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred and score, the share of its words in that language.

    A null text, and one without any letter, is 'und' with score 0.
    """
    return map_texts(docs, ["doc_id"], "lang_pred string, score double", _lazily(model, Labeller.documents))


def with_language(docs: DataFrame, model: LanguageModel, least_score: float = 0.3) -> DataFrame:
    """The documents, all columns, that are in a language the model knows.

    Documents without letters go, and those of which no language has ``least_score`` of the words. A
    missing ``lang`` is filled in.
    """
    names = docs.columns
    numbered = docs.toDF(*[f"c{i}" for i in range(len(names))])
    found = map_texts(
        numbered,
        numbered.columns,
        "_lang string, _score double",
        lambda texts, label=_lazily(model, Labeller.documents): dict(zip(("_lang", "_score"), label(texts).values())),
        numbered.columns[names.index("text")],
    )
    known = found.where((F.col("_lang") != UNKNOWN) & (F.col("_score") >= least_score))
    lang = numbered.columns[names.index("lang")]
    return known.withColumn(lang, F.coalesce(lang, "_lang")).drop("_lang", "_score").toDF(*names)


def language_runs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id and ``runs``, its stretches of words in one language, in order."""
    schema = "runs array<struct<lang:string,first_word:bigint,n_words:bigint>>"
    return map_texts(docs, ["doc_id"], schema, _lazily(model, Labeller.runs))


def _lazily(model: LanguageModel, method):
    job = f"language {uuid.uuid4()}"
    return lambda texts: method(shared_by_tasks(job, lambda: Labeller(model)), texts)


def run_language(spark: SparkSession, folder: str) -> DataFrame:
    """Names the language of every document after learning from those outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    found = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
