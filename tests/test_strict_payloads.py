"""Payloads that are almost JSON objects, clips without a rate, and clocks that were never set. All are made up."""

import datetime as dt
import random

from fleetlake.operators import corpus, frames, images, telemetry

UTC = dt.timezone.utc
NOON = dt.datetime(2026, 3, 5, 12, tzinfo=UTC)


def _messages(spark, topic, payloads):
    rows = [(i, topic, "dev", i, None, NOON, 0, p.encode()) for i, p in enumerate(payloads)]
    schema = "message_id bigint, topic string, device_id string, seq bigint, ts timestamp, received_at timestamp, qos int, payload binary"
    return spark.createDataFrame(rows, schema)


def test_telemetry_takes_one_object_and_its_own_fields(spark):
    good = '{"temperature":1,"humidity":2}'
    want = {
        good + '{"a":1}': ("malformed", "dev"),
        good + " x": ("malformed", "dev"),
        good + ',"end":1}': ("malformed", "dev"),
        good + ',"b":{"c":2}': ("malformed", "dev"),
        '{"temperature":1,"humidity":2,"note":{"temperature":"x"}}': ("ok", "dev"),
        '{"temperature":"1","humidity":2,"note":{"temperature":1}}': ("incomplete", "dev"),
        '{"device_id":7,"temperature":1,"humidity":2}': ("ok", "dev"),
        '{"device_id":"own","temperature":NaN,"humidity":2}': ("nan", "own"),
        '{"note":"so: NaN, then","temperature":1,"humidity":2}': ("ok", "dev"),
    }
    rows = telemetry.parse_telemetry(_messages(spark, "esp32/data", want)).collect()
    assert {r.message_id: (r.status, r.device_id) for r in rows} == dict(enumerate(want.values()))


def test_images_and_frames_take_one_object(spark):
    image = '{"encoded_image":[' + ",".join(["0"] * 784) + "]}"
    rows = images.decode_image_messages(_messages(spark, "sensors/dev/image", [image, image + " x", image + image])).collect()
    assert {r.message_id: r.status for r in rows} == {0: "ok", 1: "malformed", 2: "malformed"}
    texts = ['{"type":"config"}', '{"type":"config"} x', "{}", '{"a":{"type":"config"}}']
    log = spark.createDataFrame(
        [(i, "dev", 1, i, NOON, "text", t.encode()) for i, t in enumerate(texts)],
        "frame_id bigint, device_id string, stream_id bigint, seq bigint, received_at timestamp, kind string, payload binary",
    )
    assert {r.frame_id: r.route for r in frames.route_frames(log).collect()} == {0: "config", 1: "invalid", 2: "ignored", 3: "ignored"}


def test_clip_without_a_rate_has_no_duration(spark):
    schema = (
        "clip_id bigint, path string, label string, speaker_id string, source string, sample_rate int, bit_depth int, "
        "channels int, recorded_at timestamp, samples array<smallint>"
    )
    clip = ("corpus/enable/a_1.wav", "enable", "a", "recorded", 0, 16, 1, NOON, [1, 2])
    clips = spark.createDataFrame([(1, *clip)], schema)
    assert [r.duration_s for r in corpus.read_audio_clips(clips).collect()] == [None]
    assert [r.clip_id for r in corpus.unreadable(clips).collect()] == [1]
