"""Quality scores from compression: a text is like what it compresses well with.

Two zstandard dictionaries are trained, one on text labelled good and one on text labelled bad.
Every document is compressed with both. The difference of the two sizes, normalised by their sum,
and the ratio of compressed to plain size go through a logistic curve, fitted on labelled
documents, which makes them a probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import fold, map_texts, read_table

DICTIONARY_BYTES = 112_640
LEVEL = 3
FEATURES = "difference double, ratio double"


@dataclass(frozen=True)
class CompressionModel:
    """The two dictionaries and the calibration: weights of the terms of ``_terms``."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _features(good: bytes, bad: bytes):
    """A function from texts to their normalised size difference and compression ratio."""
    made = []

    def features(texts: list[str]) -> dict[str, np.ndarray]:
        if not made:
            made.extend((_compressor(good), _compressor(bad)))
        sizes = np.empty((len(texts), 3))
        for i, text in enumerate(texts):
            data = text.encode()
            sizes[i] = len(made[0].compress(data)), len(made[1].compress(data)), len(data)
        with_good, with_bad, plain = sizes.T
        return {
            "difference": (with_bad - with_good) / (with_bad + with_good),
            "ratio": with_good / (plain + 16),
        }

    return features


def _terms(difference: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Terms of the calibration curve: both features, their squares and product, and a constant."""
    d = np.clip(difference, -0.3, 0.3) * 10
    r = np.log(np.clip(ratio, 0.005, 1.0))
    return np.stack([np.ones_like(d), d, r, d * d, r * r, d * r], axis=1)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, steps: int = 50) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_class: int = 4000, window_chars: int = 2000
) -> CompressionModel:
    """Fits dictionaries and calibration on a bounded sample of the labelled documents.

    At most ``per_class`` documents of each label are drawn, by the hash of their id. Each gives
    one window of ``window_chars`` characters to its dictionary, at a place drawn by hash; the
    calibration sees whole texts. Rows without a label or id are left out, repeated rows count as
    they stand. Without any text of a class its dictionary is a neutral one; without labels every
    score is 0.5.
    """
    named = labels.select(F.col("doc_id").alias("_id"), F.col("quality").cast("int").alias("_good")).dropna()
    drawn = None
    for label in (0, 1):
        part = named.where(F.col("_good") == label).orderBy(F.xxhash64("_id"), "_id").limit(per_class)
        drawn = part if drawn is None else drawn.unionByName(part)
    # The sample holds at most 2 * per_class pairs of numbers.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), F.col("doc_id") == F.col("_id"))
    begin = F.pmod(F.xxhash64("_id"), F.greatest(F.length("text") - window_chars, F.lit(1))).cast("int") + 1
    windows = sample.select("_good", F.substring(F.col("text"), begin, F.lit(window_chars)).alias("window"))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    for row in windows.dropna().collect():
        texts[row._good].append(row.window.encode())
    good, bad = _dictionary(texts[1]), _dictionary(texts[0])
    rows = np.array(
        [tuple(r) for r in map_texts(sample, ["_good"], FEATURES, _features(good, bad)).collect()]
    ).reshape(-1, 3)
    weights = _fit_logistic(_terms(rows[:, 1], rows[:, 2]), rows[:, 0])
    return CompressionModel(good, bad, tuple(float(w) for w in weights))


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary; too few texts to train on become one as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, texts).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(texts)[:DICTIONARY_BYTES] or b" " * 8


def quality_scores(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher is better) and the two compression features.

    A null text counts as empty. Empty texts get a score too, that of two equal sizes.
    """
    features, weights = _features(model.good, model.bad), np.array(model.weights)

    def score(texts: list[str]) -> dict[str, np.ndarray]:
        found = features(texts)
        z = _terms(found["difference"], found["ratio"]) @ weights
        return {"score": 1 / (1 + np.exp(-np.clip(z, -30, 30))), **found}

    return map_texts(docs, ["doc_id"], f"score double, {FEATURES}", score)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document after learning from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
