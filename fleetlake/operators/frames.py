"""WebSocket audio frames from device microphones: routing, decoding, exact slicing, padding,
stream statistics, loss, activity sessions, decimation and wake-word gating.

Order-dependent steps (slice offsets, previous frame, session starts) are two-level scans over
(stream, block) groups, so one long stream is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.common import copies_once, is_json_object, payload_text, time_bucket
from fleetlake.operators import ordered
from fleetlake.operators.corpus import unpack_pcm_udf

SLICE = 1024
RATE = 16000
# Frames per block of the per-stream scans.
SEQ_BLOCK = 4096


def frame_route() -> Column:
    """audio (binary), config (JSON object with type 'config'), ignored (other JSON objects)
    or invalid (anything else)."""
    text = payload_text(F.col("payload"))
    obj = is_json_object(text)
    kind = F.from_json(text, "type string").getField("type")
    quoted_type = text.rlike(r'"type"\s*:\s*"')
    return (
        F.when(F.col("kind") == "binary", "audio")
        .when(obj & quoted_type & (kind == "config"), "config")
        .when(obj, "ignored")
        .otherwise("invalid")
    )


def route_frames(frames: DataFrame) -> DataFrame:
    """Distinct frames with their route."""
    return copies_once(frames).withColumn("route", frame_route())


def frame_sizes(frames: DataFrame) -> DataFrame:
    """Distinct frames with their route and bytes, without the payload."""
    size = F.length("payload").cast("bigint").alias("n_bytes")
    return copies_once(frames.select(
        "frame_id", "device_id", "stream_id", "seq", "received_at", frame_route().alias("route"), size
    ))


def unpack_audio(routed: DataFrame, max_samples: int | None = None) -> DataFrame:
    """Audio frames as little-endian int16 samples (an odd last byte ignored)."""
    audio = routed.where(F.col("route") == "audio")
    return audio.select(
        "frame_id", "device_id", "stream_id", "seq", "received_at",
        unpack_pcm_udf(max_samples)("payload").alias("samples"),
    ).withColumn("n_samples", F.size("samples").cast("int"))


def cut_slices(audio: DataFrame, size: int = SLICE, sizes: DataFrame | None = None) -> DataFrame:
    """The slices of ``rechunk_slices``, with the arrival of the frame that holds each slice's last sample (heard_at).

    ``sizes`` (stream_id, size) gives streams a slice size of their own. Frames are placed by their counters
    and lengths alone; payloads are joined once, cut at the slices' bounds and decoded there. A slice is
    assembled by one small group, so a long stream is spread over as many tasks as it has slices.
    """
    n_samples = F.floor(F.length("payload") / 2).cast("bigint").alias("n_samples")
    first = F.min(F.struct("frame_id", "device_id", "received_at", n_samples)).alias("f")
    places = audio.groupBy("stream_id", "seq").agg(first).select("stream_id", "seq", "f.*")
    places = ordered.prefix_sum(places, "stream_id", ["seq"], "n_samples", "offset", F.floor(F.col("seq") / SEQ_BLOCK))
    if sizes is None:
        places = places.withColumn("size", F.lit(size))
    else:
        places = places.join(sizes, "stream_id", "left").withColumn("size", F.coalesce("size", F.lit(size)))
    places = places.where("n_samples > 0").drop("seq")
    parts = places.join(audio.select("stream_id", "frame_id", "payload"), ["stream_id", "frame_id"])
    end = F.col("offset") + F.col("n_samples")
    touched = F.sequence(F.floor(F.col("offset") / F.col("size")), F.floor((end - 1) / F.col("size")))
    parts = parts.withColumn("_k", F.explode(touched))
    low = F.greatest(F.col("_k") * F.col("size"), F.col("offset"))
    high = F.least((F.col("_k") + 1) * F.col("size"), end)
    cut = F.substring("payload", (2 * (low - F.col("offset")) + 1).cast("int"), (2 * (high - low)).cast("int"))
    parts = parts.select(
        "stream_id", (F.col("_k") + 1).cast("bigint").alias("slice_no"), "device_id", "size", "received_at",
        low.alias("_pos"), cut.alias("_bytes"),
    )
    slices = parts.groupBy("stream_id", "slice_no").agg(
        F.min("device_id").alias("device_id"),
        F.max("size").alias("size"),
        F.max_by("received_at", "_pos").alias("heard_at"),
        # Copies of a landed frame hold the same bytes at the same place.
        F.array_sort(F.array_distinct(F.collect_list(F.struct("_pos", "_bytes")))).alias("_parts"),
    )
    joined = F.aggregate("_parts", F.lit(b""), lambda whole, part: F.concat(whole, part["_bytes"]))
    slices = slices.withColumn("_bytes", joined).where(F.length("_bytes") == 2 * F.col("size"))
    return slices.select("stream_id", "slice_no", "device_id", unpack_pcm_udf(None)("_bytes").alias("samples"), "heard_at")


def rechunk_slices(audio: DataFrame, size: int = SLICE) -> DataFrame:
    """Per stream, audio frames in seq order (a repeated seq counts once, lowest frame_id) joined
    and cut into consecutive slices of exactly ``size`` samples, numbered from 1; the remainder
    is never emitted.

    ``audio`` holds audio frames (stream_id, seq, frame_id, device_id, received_at, payload); rows may repeat.
    """
    return cut_slices(audio, size).drop("heard_at")


def pad_audio(unpacked: DataFrame, n: int = SLICE) -> DataFrame:
    """Frames shorter than ``n`` samples padded with trailing zeros."""
    short = F.size("samples") < n
    pad = F.array_repeat(F.lit(0).cast("smallint"), (F.lit(n) - F.size("samples")).cast("int"))
    return unpacked.select(
        "frame_id", F.when(short, F.concat("samples", pad)).otherwise(F.col("samples")).alias("samples")
    )


def pcm_to_float(slices: DataFrame, offset: int = 0, length: int | None = None, scale: float = 1.0) -> DataFrame:
    """values[i] = samples[offset + i] * scale for i < length (stopping at the end)."""
    length_col = F.size("samples") if length is None else F.lit(length)
    part = F.when(F.lit(offset) < F.size("samples"), F.slice("samples", offset + 1, length_col)).otherwise(
        F.array().cast("array<smallint>")
    )
    return slices.select(
        "stream_id", "slice_no", F.transform(part, lambda x: x.cast("double") * F.lit(float(scale))).alias("values")
    )


def stream_stats(sizes: DataFrame, rate: int = RATE, size: int = SLICE) -> DataFrame:
    """Per stream: audio and other frames, audio bytes, samples, full slices, duration and
    first / last arrival."""
    audio = F.col("route") == "audio"
    n = F.floor(F.col("n_bytes") / 2)
    agg = sizes.groupBy("stream_id").agg(
        F.min("device_id").alias("device_id"),
        F.count_if(audio).alias("audio_frames"),
        F.count_if(~audio).alias("text_frames"),
        F.coalesce(F.sum(F.when(audio, F.col("n_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce(F.sum(F.when(audio, n)), F.lit(0)).cast("bigint").alias("samples"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return agg.select(
        "stream_id", "device_id", "audio_frames", "text_frames", "bytes", "samples",
        F.floor(F.col("samples") / size).cast("bigint").alias("slices"),
        (F.col("samples") / float(rate)).alias("duration_s"),
        "first_received_at", "last_received_at",
    )


def seq_ranges(frames: DataFrame) -> DataFrame:
    """The frame counters of each stream as ranges without a gap: stream_id, device_id, low, high.

    A range ends with its block of counters, so a long stream is spread over many tasks.
    """
    block = F.floor(F.col("seq") / SEQ_BLOCK).alias("_block")
    seqs = frames.groupBy("stream_id", block, "seq").agg(F.min("device_id").alias("device_id"))
    place = F.row_number().over(Window.partitionBy("stream_id", "_block").orderBy("seq"))
    seqs = seqs.withColumn("_run", F.col("seq") - place)
    ends = [F.min("device_id").alias("device_id"), F.min("seq").alias("low"), F.max("seq").alias("high")]
    return seqs.groupBy("stream_id", "_block", "_run").agg(*ends).drop("_block", "_run")


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges of each stream that overlap or follow each other made one."""
    order = Window.partitionBy("stream_id").orderBy("low", "high")
    before = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("low") > before + 1, F.lit(True)).cast("int")
    ranges = ranges.withColumn("_begins", begins).withColumn("_range", F.sum("_begins").over(order))
    ends = [F.min("device_id").alias("device_id"), F.min("low").alias("low"), F.max("high").alias("high")]
    return ranges.groupBy("stream_id", "_range").agg(*ends).drop("_range")


def loss_of_ranges(ranges: DataFrame) -> DataFrame:
    """The loss report of joined ranges."""
    missing = F.col("low") - F.lag("high").over(Window.partitionBy("stream_id").orderBy("low")) - 1
    frames = F.sum(F.col("high") - F.col("low") + 1)
    return ranges.withColumn("_missing", missing).groupBy("stream_id").agg(
        F.min("device_id").alias("device_id"),
        frames.alias("frames"),
        (F.max("high") - F.min("low") + 1 - frames).alias("lost"),
        F.count("_missing").alias("gaps"),
        F.coalesce(F.max("_missing"), F.lit(0)).cast("bigint").alias("largest_gap"),
    )


def loss_report(frames: DataFrame) -> DataFrame:
    """Per stream: distinct frame counters, lost frames, gaps and the largest gap."""
    return loss_of_ranges(joined_ranges(seq_ranges(frames)))


def session_pieces(frames: DataFrame, gap_ms: int = 5000, bucket_seconds: int = ordered.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Active spans of each stream within time buckets: stream_id, device_id, start, end and frames.

    ``frames`` are distinct. A long stream is spread over as many tasks as it has buckets.
    """
    bucket = time_bucket(F.col("received_at"), bucket_seconds).alias("_bucket")
    order = Window.partitionBy("stream_id", "_bucket").orderBy("received_at", "frame_id")
    rows = frames.select("frame_id", "stream_id", "device_id", "received_at", bucket)
    rows = rows.withColumn("_begins", _stalled(F.col("received_at"), F.lag("received_at").over(order), gap_ms).cast("int"))
    rows = rows.withColumn("_piece", F.sum("_begins").over(order))
    return rows.groupBy("stream_id", "_bucket", "_piece").agg(
        F.min("device_id").alias("device_id"),
        F.min("received_at").alias("start"),
        F.max("received_at").alias("end"),
        F.count(F.lit(1)).alias("frames"),
    ).drop("_bucket", "_piece")


def _stalled(time: Column, last: Column, gap_ms: int) -> Column:
    """Whether a session begins at ``time``, the last frame having come at ``last``."""
    return F.coalesce(F.unix_micros(time) - F.unix_micros(last) > gap_ms * 1000, F.lit(True))


def joined_sessions(pieces: DataFrame, gap_ms: int = 5000) -> DataFrame:
    """Sessions of each stream from the pieces of its time buckets."""
    order = Window.partitionBy("stream_id").orderBy("start")
    pieces = pieces.withColumn("_last", F.lag("end").over(order))
    pieces = pieces.withColumn("_begins", _stalled(F.col("start"), F.col("_last"), gap_ms).cast("int"))
    stall = (F.unix_micros("start") - F.unix_micros("_last")) / 1000.0
    pieces = pieces.withColumn("_session", F.sum("_begins").over(order))
    return pieces.groupBy("stream_id", "_session").agg(
        F.min("device_id").alias("device_id"),
        F.min("start").alias("session_start"),
        F.max("end").alias("session_end"),
        F.sum("frames").alias("frames"),
        F.max(F.when(F.col("_begins") == 1, stall)).alias("stall_ms"),
    ).drop("_session")


def activity_sessions(frames: DataFrame, gap_ms: int = 5000, bucket_seconds: int = ordered.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Sessions of each stream, split where frames stall for more than ``gap_ms``; stall_ms is
    the time since the previous session's end."""
    return joined_sessions(session_pieces(frames, gap_ms, bucket_seconds), gap_ms)


def slice_numbers(sizes: DataFrame, size: int = SLICE) -> DataFrame:
    """The numbers of each stream's slices, from the lengths of its frames."""
    audio = sizes.where(F.col("route") == "audio")
    n = F.floor(F.min_by("n_bytes", "frame_id") / 2)
    streams = audio.groupBy("stream_id", "seq").agg(n.alias("n")).groupBy("stream_id").agg(F.floor(F.sum("n") / size).alias("n"))
    return streams.where("n > 0").select("stream_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n"))).alias("slice_no"))


def decimate_results(slices: DataFrame, n: int = 4) -> DataFrame:
    """Slices reported by the device: slice_no >= 2n and a multiple of n."""
    return slices.where((F.col("slice_no") >= 2 * n) & (F.col("slice_no") % n == 0)).select("stream_id", "slice_no")


def gate_on_keyword(frames: DataFrame, detections: DataFrame, hold_seconds: float = 10.0) -> DataFrame:
    """Frames of a device arriving within ``hold_seconds`` after one of its wake-word detections
    (ts <= received_at <= ts + hold), by an as-of join to the latest detection."""
    bucket = max(3600, int(hold_seconds) + 1)
    joined = ordered.latest_before(
        frames.select("frame_id", "device_id", "received_at"),
        detections.select("device_id", "ts", "prediction_id"),
        "device_id", "received_at", "ts", "prediction_id", hold_seconds, bucket,
        anchor_first=True, probe_id="frame_id",
    )
    return joined.where(F.col("_anchor_id").isNotNull()).select("frame_id", "device_id", "received_at")
