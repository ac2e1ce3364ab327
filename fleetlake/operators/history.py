"""What happened to each device: its daily health, its overheating incidents and its voice requests.

All are ordered scans of a device's or stream's rows, done in time buckets (see ``ordered``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.common import copies_once, time_bucket
from fleetlake.functions.topics import topic_matches
from fleetlake.operators import ordered
from fleetlake.operators.corpus import unpack_pcm_udf
from fleetlake.operators.frames import frame_route
from fleetlake.operators.predictions import top_class_cols
from fleetlake.operators.telemetry import parse_telemetry

DEFAULT_RATE = 16000


def device_health(messages: DataFrame) -> DataFrame:
    """Per device and UTC day of arrival: messages, errors, rejected readings, longest silence.

    A silence is the time since the device's last message, on whatever day that was, and counts on the
    day it ends.
    """
    rejected = parse_telemetry(messages).where(F.col("status") != "ok").select("message_id", F.lit(True).alias("_bad"))
    rows = copies_once(messages.where(F.col("device_id").isNotNull()).select("message_id", "topic", "device_id", "received_at"))
    rows = rows.join(rejected, "message_id", "left")
    hour = time_bucket(F.col("received_at"), ordered.DEFAULT_BUCKET_SECONDS)
    rows = ordered.with_previous(rows, "device_id", ["received_at", "message_id"], "received_at", "_last", hour)
    silence = (F.unix_micros("received_at") - F.unix_micros("_last")) / 1e6
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    return rows.groupBy("device_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(topic_matches(F.col("topic"), "sensors/+/error")).alias("errors"),
        F.count_if(F.coalesce("_bad", F.lit(False))).alias("rejected"),
        F.max(silence).alias("longest_silence_s"),
    )


def alarm_incidents(commands: DataFrame, replies: DataFrame) -> DataFrame:
    """Unbroken runs of ON commands of a device, and when the device was first told.

    ``commands`` is a command log, ``replies`` are normalised control replies. A reply belongs to the
    last incident that began by then, if it hadn't ended.
    """
    hours = ordered.DEFAULT_BUCKET_SECONDS
    order = ["_t", "_kind", "seq", "message_id"]
    rows = commands.select("device_id", F.col("event_time").alias("_t"), F.lit(0).alias("_kind"), "seq", "message_id", "command", "temperature")
    rows = ordered.with_previous(rows, "device_id", order, "command", "_last", time_bucket(F.col("_t"), hours))
    on, was_on = F.col("command") == "ON", F.coalesce(F.col("_last") == "ON", F.lit(False))
    rows = rows.withColumn("_start", F.when(on & ~was_on, F.struct("message_id", "_t")))
    told = replies.where((F.col("command") == "ON") & F.col("device_id").isNotNull()).select(
        "device_id", F.col("sent_at").alias("_t"), F.lit(1).alias("_kind"), F.col("reply_id").alias("message_id")
    )
    events = rows.unionByName(told, allowMissingColumns=True)
    events = ordered.latest_non_null(events, "device_id", "_t", order, "_start", "_incident", hours)
    command = F.col("_kind") == 0
    incidents = events.where(F.col("_incident").isNotNull()).groupBy("device_id", "_incident").agg(
        F.min(F.when(command & (F.col("command") == "OFF") & (F.col("_last") == "ON"), F.col("_t"))).alias("ended_at"),
        F.count_if(command & (F.col("command") == "ON")).alias("readings"),
        F.max(F.when(command & (F.col("command") == "ON"), F.col("temperature"))).alias("peak_temperature"),
        F.min(F.when(~command, F.col("_t"))).alias("_told"),
    )
    return incidents.select(
        F.col("_incident.message_id").alias("incident_id"),
        "device_id",
        F.col("_incident._t").alias("started_at"),
        "ended_at",
        "readings",
        "peak_temperature",
        F.when(F.col("ended_at").isNull() | (F.col("_told") < F.col("ended_at")), F.col("_told")).alias("notified_at"),
    )


def stream_rates(frames: DataFrame) -> DataFrame:
    """The sample rate that each stream's first config frame with a usable one states (stream_id, rate)."""
    text = F.col("payload").cast("string")
    value = F.try_variant_get(F.try_parse_json(text), "$.sample_rate", "variant")
    whole = F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    rate = F.when(whole, F.try_variant_get(value, "$", "bigint"))
    configs = frames.where(frame_route() == "config").select("stream_id", "seq", rate.alias("rate"))
    usable = configs.where(F.col("rate").between(8000, 96000))
    return usable.groupBy("stream_id").agg(F.min_by("rate", F.struct("seq", "rate")).cast("int").alias("rate"))


def voice_requests(frames: DataFrame, detections: DataFrame, hold_seconds: int = 10, least_score: float = 0.7) -> DataFrame:
    """The audio that follows a stream's wake words, one row per request.

    A confident wake word opens its stream for ``hold_seconds``; spans that overlap or touch are one
    request, which gets the stream's audio frames that arrive in it, in the order of their counter.
    """
    hold = F.make_dt_interval(secs=F.lit(float(hold_seconds)))
    hours = ordered.DEFAULT_BUCKET_SECONDS
    top, _, _ = top_class_cols(F.col("scores"))
    sure = F.element_at("scores", 1) >= F.lit(least_score).cast("float")
    wakes = copies_once(detections).where((top == 0) & sure).select("stream_id", "detection_id", F.col("ts").alias("_t"))
    order = ["_t", "detection_id"]
    wakes = ordered.with_previous(wakes, "stream_id", order, "_t", "_last", time_bucket(F.col("_t"), hours))
    wakes = wakes.withColumn("_start", F.when(F.col("_last").isNull() | (F.col("_t") > F.col("_last") + hold), F.col("_t")))
    wakes = ordered.latest_non_null(wakes, "stream_id", "_t", order, "_start", "wake_at", hours)
    requests = wakes.groupBy("stream_id", "wake_at").agg(
        (F.max("_t") + hold).alias("until_at"), F.count(F.lit(1)).alias("wake_words")
    )
    audio = copies_once(frames.where(F.col("kind") == "binary").select("stream_id", "seq", "frame_id", "received_at"))
    audio = audio.groupBy("stream_id", "seq").agg(F.min(F.struct("frame_id", "received_at")).alias("f"))
    audio = audio.select("stream_id", "seq", "f.frame_id", F.col("f.received_at").alias("_t"), F.lit(1).alias("_kind"))
    opened = requests.select("stream_id", F.col("wake_at").alias("_t"), F.lit(0).alias("_kind"), F.col("wake_at").alias("_open"))
    heard = ordered.latest_non_null(
        audio.unionByName(opened, allowMissingColumns=True), "stream_id", "_t", ["_t", "_kind", "frame_id"], "_open", "wake_at", hours
    )
    heard = heard.where("_kind = 1").join(requests, ["stream_id", "wake_at"]).where(F.col("_t") <= F.col("until_at"))
    payloads = copies_once(frames.where(F.col("kind") == "binary").select("stream_id", "frame_id", "payload"))
    parts = heard.select("stream_id", "frame_id", "seq", "wake_at", "until_at", "wake_words").join(payloads, ["stream_id", "frame_id"])
    parts = parts.withColumn("samples", unpack_pcm_udf(None)("payload"))
    joined = parts.groupBy("stream_id", "wake_at", "until_at", "wake_words").agg(
        F.count(F.lit(1)).alias("frames"), F.sort_array(F.collect_list(F.struct("seq", "samples"))).alias("_parts")
    )
    return joined.join(stream_rates(frames), "stream_id", "left").select(
        "stream_id", "wake_at", "until_at", "wake_words",
        F.coalesce("rate", F.lit(DEFAULT_RATE)).alias("sample_rate"), "frames",
        F.flatten(F.transform("_parts", lambda p: p["samples"])).alias("samples"),
    )
