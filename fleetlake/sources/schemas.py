"""Explicit schemas of the landed fleet tables.

Every reader passes one of these, so a file never decides its own types and a change of type in
the landed data is caught before a job runs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TYPES = {
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "string": StringType(),
    "timestamp": TimestampType(),
    "binary": BinaryType(),
    "array<smallint>": ArrayType(ShortType()),
    "array<float>": ArrayType(FloatType()),
}


def _schema(columns: str) -> StructType:
    """A schema from 'name type, ...' pairs, with the few types the landed tables use."""
    fields = []
    for pair in columns.split(","):
        name, type_name = pair.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

SENSOR_MESSAGES = _schema(
    "message_id bigint, topic string, device_id string, seq bigint, ts timestamp, "
    "received_at timestamp, qos int, payload binary"
)
CONTROL_REPLIES = _schema(
    "reply_id bigint, device_id string, topic string, sent_at timestamp, payload binary"
)
# The twelve reading columns, in the order the sensor table (and the device's feature vector) uses.
READING_COLUMNS = [
    "temperature", "humidity", "tvoc_ppb", "eco2_ppm", "h2_raw", "ethanol_raw",
    "pressure_hpa", "pm1_0", "pm2_5", "nc0_5", "nc1_0", "nc2_5",
]
SENSOR_READINGS = _schema(
    "reading_id bigint, device_id string, ts timestamp, "
    + ", ".join(f"{c} double" for c in READING_COLUMNS)
    + ", alarm int"
)
IMAGE_FRAMES = _schema(
    "image_id bigint, device_id string, captured_at timestamp, height int, width int, "
    "channels int, pixels array<smallint>, label int"
)
AUDIO_CLIPS = _schema(
    "clip_id bigint, path string, label string, speaker_id string, source string, "
    "sample_rate int, bit_depth int, channels int, recorded_at timestamp, samples array<smallint>"
)
AUDIO_FRAMES = _schema(
    "frame_id bigint, device_id string, stream_id bigint, seq bigint, received_at timestamp, "
    "kind string, payload binary"
)
PREDICTIONS = _schema(
    "prediction_id bigint, run_id string, task string, device_id string, sample_id bigint, "
    "ts timestamp, label int, scores array<float>"
)
VOICE_DETECTIONS = _schema("detection_id bigint, device_id string, stream_id bigint, ts timestamp, scores array<float>")
VOICE_TAKES = _schema(
    "take_id bigint, speaker_id string, label string, setting string, recorded_at timestamp, samples array<smallint>"
)
MODEL_RUNS = _schema(
    "run_id string, model string, task string, precision string, n_params bigint, size_kb double, "
    "ram_kb double, latency_ms double, config string, logged_at timestamp"
)
DEVICE_BUDGETS = _schema(
    "device_class string, max_size_kb double, max_ram_kb double, max_latency_ms double, "
    "min_accuracy double"
)
CLASS_NAMES = _schema("task string, class_id int, class_name string")
TOPIC_FILTERS = _schema("subscriber string, filter string")

SCHEMAS = {
    "sensor_messages": SENSOR_MESSAGES,
    "control_replies": CONTROL_REPLIES,
    "sensor_readings": SENSOR_READINGS,
    "image_frames": IMAGE_FRAMES,
    "audio_clips": AUDIO_CLIPS,
    "audio_frames": AUDIO_FRAMES,
    "predictions": PREDICTIONS,
    "voice_frames": AUDIO_FRAMES,
    "voice_detections": VOICE_DETECTIONS,
    "voice_takes": VOICE_TAKES,
    "model_runs": MODEL_RUNS,
    "device_budgets": DEVICE_BUDGETS,
    "class_names": CLASS_NAMES,
    "topic_filters": TOPIC_FILTERS,
}

# The column whose equal values mark copies of one landed row (at-least-once landing).
ROW_KEYS = {
    "sensor_messages": "message_id",
    "control_replies": "reply_id",
    "sensor_readings": "reading_id",
    "image_frames": "image_id",
    "audio_clips": "clip_id",
    "audio_frames": "frame_id",
    "predictions": "prediction_id",
    "voice_frames": "frame_id",
    "voice_detections": "detection_id",
    "voice_takes": "take_id",
}
