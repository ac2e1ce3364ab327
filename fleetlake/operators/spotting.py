"""Keyword spotting over audio streams: model windows of the latest slices, and scoring.

A device classifies, on every new slice, the window made of its latest ``per_window`` slices.
Over a slice table that is a sliding window of rows; instead of one ordered window partition per
stream (which would put a long stream in one task), each slice is copied into the
``per_window`` windows it belongs to and windows are assembled by a shuffle keyed by
(stream, last slice). Each slice is copied a fixed number of times, so the cost stays linear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.operators import corpus as cp
from fleetlake.operators import networks as nw
from fleetlake.operators import ordered
from fleetlake.operators.frames import RATE, cut_slices, frame_route
from fleetlake.operators.history import stream_rates
from fleetlake.operators.predictions import top_class_cols

# Samples in one model slice and slices in one model window (4 x 4000 = one second at 16 kHz).
MODEL_SLICE = 4000
SLICES_PER_WINDOW = 4


def latest_windows(slices: DataFrame, per_window: int = SLICES_PER_WINDOW, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per slice that completes a window: the samples of it and the slices before it.

    Input columns: stream_id, slice_no (from 1), device_id, samples. Only full windows are kept,
    so the first is at slice ``per_window``. ``keep`` names further columns, taken from a window's last slice.
    """
    copies = slices.select(
        "stream_id", "device_id", "slice_no", "samples", *keep,
        F.explode(F.sequence(F.lit(0), F.lit(per_window - 1))).alias("_j"),
    ).withColumn("_end", F.col("slice_no") + F.col("_j"))
    windows = copies.groupBy("stream_id", "_end").agg(
        F.min("device_id").alias("device_id"),
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct("slice_no", "samples"))).alias("_parts"),
        *[F.max_by(c, "slice_no").alias(c) for c in keep],
    )
    return windows.where(F.col("_n") == per_window).select(
        "stream_id",
        F.col("_end").alias("slice_no"),
        "device_id",
        F.flatten(F.transform("_parts", lambda p: p["samples"])).alias("samples"),
        *keep,
    )


def stream_windows(frames: DataFrame) -> DataFrame:
    """The latest second of each stream at each of its slices, a quarter of a second long, brought to 16 kHz.

    ``frames`` is a WebSocket frame log, whose config frames state the streams' own sample rates. heard_at is
    the arrival of the frame that completes the window.
    """
    rates = stream_rates(frames)
    sizes = rates.select("stream_id", F.floor(F.col("rate") / SLICES_PER_WINDOW).cast("int").alias("size"))
    slices = cut_slices(frames.where(frame_route() == "audio"), MODEL_SLICE, sizes)
    windows = latest_windows(slices, keep=("heard_at",)).join(rates, "stream_id", "left")
    heard = cp.resample_udf(RATE)("samples", F.coalesce("rate", F.lit(RATE)))
    # Rates that no four slices divide leave a window a few samples short.
    silence = F.array_repeat(F.lit(0).cast("smallint"), RATE)
    return windows.withColumn("samples", F.slice(F.concat(heard, silence), 1, RATE)).drop("rate")


def score_windows(windows: DataFrame, net: nw.Network, mean: float, std: float) -> DataFrame:
    """The windows' class probabilities (scores) in place of their samples."""
    features = windows.withColumn("features", cp.features_udf("mfcc")("samples")).drop("samples")
    x = F.transform(F.flatten("features"), lambda v: (v - F.lit(mean)) / F.lit(std))
    return features.withColumn("scores", nw.probabilities_udf(net)(x)).drop("features")


def session_keywords(sessions: DataFrame, scores: DataFrame, every: int = SLICES_PER_WINDOW, sure: float = 0.7) -> DataFrame:
    """What a device would show in each session of its stream, also in sessions without a window.

    ``scores`` are scored windows with ``heard_at``, which tells their session. Devices report every
    ``every``-th slice after the warm-up.
    """
    class_id, confidence, _ = top_class_cols(F.col("scores"))
    keyword = F.element_at(F.array(*map(F.lit, cp.KEYWORD_CLASSES)), class_id + 1)
    heard = scores.select(
        "stream_id", "slice_no", F.col("heard_at").alias("_t"), F.lit(1).alias("_kind"),
        keyword.alias("keyword"), confidence.alias("confidence"),
    )
    start = F.col("session_start")
    starts = sessions.select("stream_id", start.alias("_t"), F.lit(0).alias("_kind"), start.alias("_start"))
    heard = ordered.latest_non_null(
        heard.unionByName(starts, allowMissingColumns=True), "stream_id", "_t", ["_t", "_kind", "slice_no"], "_start", "session_start"
    ).where("_kind = 1")
    reported = (F.col("slice_no") >= 2 * every) & (F.col("slice_no") % every == 0)
    shown = F.sort_array(F.collect_list(F.when(reported, F.struct("slice_no", "keyword"))))
    found = heard.groupBy("stream_id", "session_start").agg(
        F.count(F.lit(1)).alias("windows"),
        F.transform(shown, lambda r: r["keyword"]).alias("keywords"),
        F.avg((F.col("confidence") > sure).cast("double")).alias("confident_share"),
    )
    keywords = F.coalesce("keywords", F.array().cast("array<string>"))
    return sessions.join(found, ["stream_id", "session_start"], "left").select(
        "stream_id", "session_start", "session_end",
        F.coalesce("windows", F.lit(0)).cast("bigint").alias("windows"),
        F.size(keywords).cast("bigint").alias("reported"), keywords.alias("keywords"), "confident_share",
    )


def classify_windows(windows: DataFrame, net: nw.Network, mean: float, std: float, class_names: DataFrame) -> DataFrame:
    """MFCC features, network scores, top class (first index wins) and keyword of each window."""
    scored = score_windows(windows, net, mean, std)
    class_id, conf, pct = top_class_cols(F.col("scores"))
    top = scored.select(
        "stream_id", "slice_no", "device_id", class_id.alias("class_id"), conf.alias("confidence"),
        pct.alias("confidence_pct"),
    )
    names = class_names.select("class_id", F.col("class_name").alias("keyword"))
    return top.join(F.broadcast(names), "class_id", "left").select(
        "stream_id", "slice_no", "device_id", "class_id", "keyword", "confidence", "confidence_pct"
    )
