"""The keyword-audio corpus: ingest, validation, labels, speaker split, balance, windows,
versions, PCM conversion, resampling, features and augmentation.

Clip-level work is one row per clip; NumPy runs inside Arrow batches of clips (never one row
per sample), and every aggregate is a partial-then-final hash aggregate.
"""

from __future__ import annotations

import io
import wave
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ArrowUDFType, arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DataType, FloatType, ShortType

from fleetlake.functions import dsp
from fleetlake.functions.common import copies_once, hash_bucket

# The four training classes, in class_id order.
KEYWORD_CLASSES = ["enable", "disable", "unknown", "noise"]
_EDGE = r"^\s+|\s+$"


def plain_label(word: Column) -> Column:
    """A label word, trimmed of all white space and lower-cased."""
    return F.lower(F.regexp_replace(word, _EDGE, ""))


def folder_label(path: Column) -> Column:
    """The clip's folder word, trimmed and lower-cased."""
    return plain_label(F.element_at(F.split(path, "/"), 2))


def read_audio_clips(clips: DataFrame) -> DataFrame:
    """Distinct clips with the folder label (trimmed, lower-cased), length and duration.

    Copies of a clip are equal in every column, so they are dropped once only these are left.
    """
    n = F.size("samples")
    return copies_once(clips.select(
        "clip_id",
        folder_label(F.col("path")).alias("folder_label"),
        "speaker_id",
        "source",
        "sample_rate",
        F.when(F.col("samples").isNotNull(), n).cast("int").alias("n_samples"),
        F.when((F.col("sample_rate") > 0) & (F.col("channels") > 0), n / (F.col("sample_rate") * F.col("channels")))
        .cast("double")
        .alias("duration_s"),
    ))


def unreadable(clips: DataFrame) -> DataFrame:
    """Clips that cannot be used at all: no samples or a non-positive rate or channel count."""
    return clips.where(
        F.col("samples").isNull() | (F.col("sample_rate") <= 0) | (F.col("channels") <= 0)
    ).select("clip_id", "path", F.lit("unreadable").alias("error"))


_WAV_SCHEMA = (
    "path string, label string, sample_rate int, bit_depth int, channels int, samples array<smallint>, error string"
)


def _decode_wavs(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            label = path.rstrip("/").split("/")[-2] if "/" in path else None
            try:
                with wave.open(io.BytesIO(content)) as w:
                    rate, width, channels = w.getframerate(), w.getsampwidth(), w.getnchannels()
                    raw = w.readframes(w.getnframes())
                if width not in (1, 2):
                    raise ValueError(f"{8 * width}-bit samples")
                wide = np.frombuffer(raw, "<i2") if width == 2 else (np.frombuffer(raw, np.uint8).astype(np.int16) - 128) * 256
                out.append((path, label, rate, 8 * width, channels, wide.astype(np.int16), None))
            except Exception as exc:  # an unreadable file becomes an error row
                out.append((path, label, None, None, None, None, str(exc)))
        yield pd.DataFrame(out, columns=["path", "label", "sample_rate", "bit_depth", "channels", "samples", "error"])


def read_wav_folder(spark, root: str) -> DataFrame:
    """A folder of WAV files (``<root>/<label>/<file>.wav``) as clips; unreadable files become
    rows with an error and no samples."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.wav")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select("path", "content")
    )
    return files.mapInPandas(_decode_wavs, _WAV_SCHEMA)


def validate_clips(clips: DataFrame, rate: int = 16000, depth: int = 16) -> DataFrame:
    """Issues in order: rate, depth, channels, duration (not 1 s), silent, clipped (>1% at full
    scale)."""
    s = F.col("samples")
    n = F.size(s)
    full = F.size(F.filter(s, lambda x: (x == -32768) | (x == 32767)))
    issues = F.array_compact(
        F.array(
            F.when(F.col("sample_rate") != rate, F.lit("rate")),
            F.when(F.col("bit_depth") != depth, F.lit("depth")),
            F.when(F.col("channels") != 1, F.lit("channels")),
            F.when(n != F.col("sample_rate"), F.lit("duration")),
            F.when(F.forall(s, lambda x: x == 0), F.lit("silent")),
            F.when(full > 0.01 * n, F.lit("clipped")),
        )
    )
    return clips.withColumn("issues", issues).withColumn("ok", F.size("issues") == 0)


def with_class(ingested: DataFrame, classes: list[str] = KEYWORD_CLASSES) -> DataFrame:
    """Adds the training class of the folder label: enable, disable and noise stay, others are
    'unknown'; class_id is the position in enable, disable, unknown, noise."""
    keep = [c for c in classes if c != "unknown"]
    name = F.when(F.col("folder_label").isin(*keep), F.col("folder_label")).otherwise(F.lit("unknown"))
    ids = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(i))])
    return ingested.withColumn("class_name", name).withColumn("class_id", ids[F.col("class_name")].cast("int"))


def merge_corpora(ingested: DataFrame, classes: list[str] = KEYWORD_CLASSES) -> DataFrame:
    """Downloaded and recorded clips with their training class."""
    return with_class(ingested, classes).select("clip_id", "source", "speaker_id", "class_name", "class_id")


def split_speakers(df: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Whole speakers to 'train' or 'test' by a hash of (seed, speaker); no speaker is train."""
    cut = int(round(10_000 * test_share))
    test = F.pmod(hash_bucket(seed, F.col("speaker_id")), F.lit(10_000)) < cut
    return df.withColumn(
        "split", F.when(F.col("speaker_id").isNotNull() & test, "test").otherwise("train")
    )


def class_balance(df: DataFrame, min_count: int = 50) -> DataFrame:
    """Count and share per (split, class), per split and overall; small classes flagged."""
    r = df.rollup("split", "class_name").agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
    share = F.col("n") / F.max("n").over(Window.partitionBy("split", (F.col("_g") == 3)))
    return r.select(
        "split", "class_name", "n", share.alias("share"),
        ((F.col("_g") == 0) & (F.col("n") < min_count)).alias("small"),
    )


def rebalance_weights(df: DataFrame) -> DataFrame:
    """Weight n / (k * n_c) for each clip of class c: every class then weighs n / k."""
    counts = df.groupBy("class_name").agg(F.count(F.lit(1)).alias("n_c"))
    whole = Window.partitionBy(F.lit(0))
    counts = counts.select(
        "class_name", "n_c", F.sum("n_c").over(whole).alias("n"), F.count(F.lit(1)).over(whole).alias("k")
    )
    return df.join(F.broadcast(counts), "class_name").select(
        "clip_id", "class_name", (F.col("n") / (F.col("k") * F.col("n_c"))).alias("weight")
    )


def window_clips(clips: DataFrame, size_ms: int = 1000, hop_ms: int = 500, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fixed-length windows starting at 0, hop, 2 hop, ... while they fit, numbered from 0; each has
    its clip's ``keep`` columns."""
    size = (F.col("sample_rate") * size_ms / 1000).cast("int")
    hop = (F.col("sample_rate") * hop_ms / 1000).cast("int")
    n = F.size("samples")
    count = F.when(n >= size, F.floor((n - size) / hop) + 1).otherwise(0).cast("int")
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    w = clips.select("clip_id", *keep, "samples", "sample_rate", size.alias("_size"), hop.alias("_hop"), F.posexplode(starts).alias("window_index", "_k"))
    start = (F.col("_k") * F.col("_hop")).cast("int")
    return w.select(
        "clip_id", "sample_rate", F.col("window_index").cast("int").alias("window_index"), start.alias("start_sample"),
        F.slice("samples", start + 1, F.col("_size")).alias("samples"), *keep,
    )


def snapshot_diff(v1: DataFrame, v2: DataFrame) -> DataFrame:
    """added / removed / changed / same per clip between two labelled versions (exact compare)."""
    a = v1.select("clip_id", F.col("label").alias("label_v1"), F.lit(True).alias("_in1"))
    b = v2.select("clip_id", F.col("label").alias("label_v2"), F.lit(True).alias("_in2"))
    j = a.join(b, "clip_id", "full")
    change = (
        F.when(F.col("_in1").isNull(), "added")
        .when(F.col("_in2").isNull(), "removed")
        .when(~F.col("label_v1").eqNullSafe(F.col("label_v2")), "changed")
        .otherwise("same")
    )
    return j.select("clip_id", change.alias("change"), "label_v1", "label_v2")


def _values(column: pa.Array) -> list:
    """The column's values, arrays as NumPy views; None for null."""
    if pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        return list(column.to_pandas())
    return column.to_pylist()


def audio_udf(fn: Callable, returns: DataType, rows_at_once: int = 64):
    """A column function from ``fn``, which maps one row's values to the row's result.

    An Arrow batch may hold thousands of clips. They are converted, and their results sent back, a few at a
    time, so that a worker's memory doesn't grow with the batch.
    """
    kind = to_arrow_type(returns)

    def run(batches):
        for columns in batches:
            columns = columns if isinstance(columns, tuple) else (columns,)
            for at in range(0, len(columns[0]), rows_at_once):
                rows = zip(*[_values(c.slice(at, rows_at_once)) for c in columns])
                yield pa.array([fn(*row) for row in rows], kind, from_pandas=True)

    return arrow_udf(run, returns, ArrowUDFType.SCALAR_ITER)


#: Samples as little-endian 16-bit PCM bytes.
pack_pcm = audio_udf(lambda s: None if s is None else dsp.pack_le16(s), BinaryType())


def unpack_pcm_udf(max_samples: int | None = None):
    return audio_udf(lambda b: None if b is None else dsp.unpack_le16(b, max_samples), ArrayType(ShortType()))


def pack_audio(clips: DataFrame) -> DataFrame:
    return clips.select("clip_id", pack_pcm("samples").alias("payload")).withColumn(
        "n_bytes", F.length("payload").cast("int")
    )


def to_pcm16(values):
    """Float audio to 16-bit PCM as the browser client does: clamp to [-1, 1], negatives times
    32768, others times 32767, truncated toward zero; NaN gives 0."""

    def one(x):
        c = F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0))
        scaled = F.when(c < 0, c * 32768.0).otherwise(c * 32767.0)
        return F.when(F.isnan(x) | x.isNull(), F.lit(0)).otherwise(scaled.cast("int")).cast("smallint")

    return F.transform(values, one)


def resample_udf(rate: int):
    def run(samples, own_rate):
        if samples is None or own_rate == rate:
            return samples
        return dsp.to_int16(dsp.resample(samples, int(own_rate), rate))

    return audio_udf(run, ArrayType(ShortType()))


def resample_audio(clips: DataFrame, rate: int = 16000) -> DataFrame:
    """Every one-channel clip at ``rate`` by band-limited interpolation."""
    one = clips.where(F.col("channels") == 1)
    out = one.select("clip_id", resample_udf(rate)("samples", "sample_rate").alias("samples"))
    return out.select("clip_id", F.lit(rate).alias("sample_rate"), F.size("samples").alias("n_samples"), "samples")


def features_udf(kind: str):
    f = dsp.mfcc if kind == "mfcc" else dsp.mfe
    return audio_udf(lambda s: list(f(np.asarray(s)).astype(np.float32)), ArrayType(ArrayType(FloatType())))


def audio_features(windows: DataFrame, kind: str = "mfcc", keep: tuple[str, ...] = ()) -> DataFrame:
    """MFCC (13 per frame) or MFE (32 log filter energies per frame) of 16 kHz windows,
    frame-major, beside the windows' ``keep`` columns."""
    w = windows.where(F.col("sample_rate") == 16000)
    return w.select("clip_id", "window_index", *keep, features_udf(kind)("samples").alias("features")).withColumn(
        "n_frames", F.size("features").cast("int")
    ).select("clip_id", "window_index", "n_frames", "features", *keep)


def _augment_udf(seed: int):
    def run(samples, clip_id, copy, kind):
        rng = np.random.default_rng([seed, int(clip_id), int(copy)])
        x = np.asarray(samples, dtype=np.float64)
        if kind == "noise":
            level = rng.uniform(0.005, 0.05) * 32768.0
            y = x + rng.normal(0.0, level, len(x))
        elif kind == "shift":
            shift = int(rng.integers(-len(x) // 10, len(x) // 10 + 1)) if len(x) >= 10 else 0
            y = np.zeros_like(x)
            if shift >= 0:
                y[shift:] = x[: len(x) - shift]
            else:
                y[:shift] = x[-shift:]
        else:
            factor = rng.uniform(0.9, 1.1)
            stretched = dsp.resample(x, 16000, int(round(16000 / factor)))
            y = np.zeros_like(x)
            m = min(len(x), len(stretched))
            y[:m] = stretched[:m]
        return dsp.to_int16(y)

    return audio_udf(run, ArrayType(ShortType()))


AUGMENTATIONS = ["noise", "shift", "pitch"]


def augment_audio(clips: DataFrame, copies: int = 3, seed: int = 42) -> DataFrame:
    """``copies`` augmented copies of each clip, cycling noise masking, time shift and pitch
    shift; each copy is seeded by (seed, clip, copy), so reruns give the same rows."""
    kinds = F.array(*[F.lit(k) for k in AUGMENTATIONS])
    c = clips.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"))
    c = c.withColumn("augmentation", F.element_at(kinds, (F.col("copy") % len(AUGMENTATIONS)) + 1))
    return c.withColumn("samples", _augment_udf(seed)("samples", "clip_id", "copy", "augmentation"))
