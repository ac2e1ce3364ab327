"""Telemetry messages: parse, deduplicate, validate, decide, convert and re-encode.

The device publishes flat JSON (device id, temperature, humidity, epoch-second timestamp) on
``esp32/data`` or ``sensors/<device>/telemetry``; a host turns each reading into an ON / OFF
command. These operators do that over a landed message log, with bad messages set aside.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.common import copies_once, is_json_object, is_string_field, payload_text, real, top_level

TELEMETRY_TOPICS = r"^(esp32/data|sensors/[^/]*/telemetry)$"
TELEMETRY_JSON = "device_id string, temperature double, humidity double, timestamp double"
PARSED_COLUMNS = [
    "message_id", "topic", "device_id", "seq", "event_time", "received_at",
    "temperature", "humidity", "status",
]
# Default slots of the 12-value feature vector the device scores; slots 0 and 1 are live readings.
FEATURE_DEFAULTS = [0.0, 0.0, 0.0, 400.0, 12306.0, 18520.0, 939.735, 0.0, 0.0, 0.0, 0.0, 0.0]


def parse_telemetry(messages: DataFrame) -> DataFrame:
    """One row per distinct telemetry message_id, parsed, with a status.

    status: 'malformed' (not one JSON object), 'incomplete' (temperature or humidity absent, null
    or not a JSON number), 'nan' (either is NaN) or 'ok'; checked in that order. Readings are
    kept for 'ok' and 'nan'. device_id and event_time come from the payload when present.
    """
    m = copies_once(messages.where(F.col("topic").rlike(TELEMETRY_TOPICS)))
    m = m.withColumn("_text", payload_text(F.col("payload")))
    m = m.withColumn("_obj", F.col("_text").isNotNull() & is_json_object(F.col("_text")))
    m = m.withColumn("_j", F.from_json("_text", TELEMETRY_JSON)).withColumn("_v", top_level(F.col("_text")))

    def number(field: str):
        return F.when(~is_string_field(F.col("_v"), field), F.col(f"_j.{field}"))

    # Columns of their own, as each is used more than once.
    m = m.select(
        "*", number("temperature").alias("_temp"), number("humidity").alias("_hum"), number("timestamp").alias("_stamp")
    )
    temp, hum, stamp = F.col("_temp"), F.col("_hum"), F.col("_stamp")
    status = (
        F.when(~F.col("_obj"), "malformed")
        .when(temp.isNull() | hum.isNull(), "incomplete")
        .when(F.isnan(temp) | F.isnan(hum), "nan")
        .otherwise("ok")
    )
    keep = F.col("status").isin("ok", "nan")
    return m.select(
        "message_id",
        "topic",
        F.coalesce(F.when(F.col("_obj") & is_string_field(F.col("_v"), "device_id"), F.col("_j.device_id")), F.col("device_id")).alias("device_id"),
        "seq",
        F.when(F.col("_obj") & real(stamp), F.timestamp_seconds(stamp))
        .otherwise(F.col("ts"))
        .alias("event_time"),
        "received_at",
        "_temp",
        "_hum",
        status.alias("status"),
    ).select(
        *PARSED_COLUMNS[:6],
        F.when(keep, F.col("_temp")).alias("temperature"),
        F.when(keep, F.col("_hum")).alias("humidity"),
        "status",
    )


def delivery_key():
    """One key per message: device and seq when both are known, else the message id."""
    keyed = F.col("device_id").isNotNull() & F.col("seq").isNotNull()
    return F.when(keyed, F.concat_ws("\u0001", F.col("device_id"), F.col("seq").cast("string"))).otherwise(
        F.concat(F.lit("#"), F.col("message_id").cast("string"))
    )


def dedupe_deliveries(parsed: DataFrame) -> DataFrame:
    """Drop redeliveries: per non-null (device_id, seq) keep the earliest received_at, then the
    lowest message_id. Rows without a device_id or seq are all kept.

    One aggregate over a delivery key (device and seq, or the message id when either is null),
    so the log is scanned once, and the choice (``min_by``) is a partial aggregate that reduces
    copies before the shuffle.
    """
    return (
        parsed.groupBy(delivery_key().alias("_dkey"))
        .agg(F.min_by(F.struct(*[F.col(c) for c in PARSED_COLUMNS]), F.struct("received_at", "message_id")).alias("r"))
        .select("r.*")
    )


def drop_invalid_readings(deduped: DataFrame) -> DataFrame:
    """Rows whose temperature and humidity are both real numbers (sentinels such as -40 kept)."""
    return deduped.where(
        F.col("status").isin("ok", "nan") & real(F.col("temperature")) & real(F.col("humidity"))
    ).select("message_id", "device_id", "seq", "event_time", "received_at", "temperature", "humidity")


def threshold_commands(readings: DataFrame, limit: float = 30.0) -> DataFrame:
    """'ON' when temperature is strictly above ``limit``, else 'OFF'; each reading alone."""
    return readings.withColumn(
        "command", F.when(F.col("temperature") > F.lit(float(limit)), "ON").otherwise("OFF")
    )


def with_fahrenheit(readings: DataFrame) -> DataFrame:
    """Each temperature in Celsius and Fahrenheit (c * 1.8 + 32)."""
    return readings.select(
        "message_id",
        F.col("temperature").alias("temperature_c"),
        (F.col("temperature") * 1.8 + 32).alias("temperature_f"),
    )


def encode_telemetry_messages(readings: DataFrame) -> DataFrame:
    """Flat JSON telemetry messages: two-decimal readings and whole epoch seconds."""
    r = readings.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    body = F.struct(
        F.col("device_id").alias("device_id"),
        F.round("temperature", 2).alias("temperature"),
        F.round("humidity", 2).alias("humidity"),
        F.floor(F.unix_micros("event_time") / 1_000_000).cast("bigint").alias("timestamp"),
    )
    return r.select(
        "message_id",
        F.concat(F.lit("sensors/"), F.col("device_id"), F.lit("/telemetry")).alias("topic"),
        F.to_json(body).alias("payload"),
    )


def assemble_features(readings: DataFrame, defaults: list[float] = FEATURE_DEFAULTS) -> DataFrame:
    """The device's 12-slot feature vector: live temperature and humidity over default slots."""
    slots = [F.col("temperature").cast("double"), F.col("humidity").cast("double")] + [
        F.lit(float(v)) for v in defaults[2:]
    ]
    return readings.select("message_id", "device_id", F.array(*slots).alias("features"))


def command_log(readings: DataFrame, limit: float = 30.0) -> DataFrame:
    """Per-reading command log of devices with a known device and event time."""
    return threshold_commands(
        readings.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull()), limit
    ).select("message_id", "device_id", "seq", "event_time", "received_at", "temperature", "command")


def throttle_readings(
    candidates: DataFrame,
    interval_seconds: float = 3.0,
    rows_per_group: int = 50_000,
    keep: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Keep a reading only when more than ``interval_seconds`` passed since the last kept one.

    Per device, in (event_time, seq, message_id) order, with the clock starting at epoch 0. The
    choice depends on kept rows, so it is a recurrence. It runs in two passes over (device,
    time bucket) groups: each group maps every possible entry row to the last row its chain keeps,
    a small fold per device picks the real entry of each bucket, and each group then emits its
    chain. No device is ever gathered into one task. A job with a folder of its own can ``keep`` a table
    of counts there (see ``throttle``).
    """
    from fleetlake.operators.throttle import throttle

    return throttle(candidates, interval_seconds, rows_per_group, keep)


def encode_prediction_messages(events: DataFrame) -> DataFrame:
    """Flat JSON prediction events on ``sensors/<device>/prediction``: device, model, predicted
    class, probability and epoch seconds, one message per scored reading and model."""
    body = F.struct("device_id", "model", "prediction", "probability", "timestamp")
    return events.where(F.col("device_id").isNotNull()).select(
        "message_id",
        "model",
        F.concat(F.lit("sensors/"), F.col("device_id"), F.lit("/prediction")).alias("topic"),
        F.to_json(body).alias("payload"),
    )


def publish_commands(commands: DataFrame) -> DataFrame:
    """Control messages for devices: the ON / OFF command of each reading on
    ``sensors/<device>/control``, with the reading's event time and seq for ordering."""
    return commands.where(F.col("device_id").isNotNull()).select(
        "message_id",
        F.concat(F.lit("sensors/"), F.col("device_id"), F.lit("/control")).alias("topic"),
        "device_id",
        "event_time",
        "seq",
        F.col("command").alias("payload"),
    )
