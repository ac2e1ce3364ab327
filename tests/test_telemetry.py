import datetime as dt
import math

import pandas as pd
from pyspark.sql import functions as F

from fleetlake.operators import telemetry as tm
from fleetlake.plans import telemetry as plans
from fleetlake.sources.schemas import SENSOR_MESSAGES

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def _messages(spark, rows):
    full = []
    for i, (topic, device, seq, payload, received) in enumerate(rows):
        full.append((i, topic, device, seq, T0, T0 + dt.timedelta(seconds=received), 0, payload))
    return spark.createDataFrame(full, SENSOR_MESSAGES)


def test_parse_statuses(spark):
    # Made-up device payloads covering each status.
    rows = [
        ("sensors/a/telemetry", "a", 1, b'{"device_id":"a","temperature":21.5,"humidity":40,"timestamp":1772400000}', 0),
        ("sensors/a/telemetry", "a", 2, b'{"device_id":"a","temperature":NaN,"humidity":40,"timestamp":1772400001}', 1),
        ("sensors/a/telemetry", "a", 3, b'{"device_id":"a","temperature":"21.5","humidity":40}', 2),
        ("sensors/a/telemetry", "a", 4, b'{"device_id":"a","temperature":21.5', 3),
        ("sensors/a/telemetry", "a", 5, b"\xef\xbb\xbf{\"temperature\":1,\"humidity\":2}", 4),
        ("sensors/a/telemetry", "a", 6, b"[1]", 5),
        ("sensors/a/telemetry", "a", 7, b"  {\"temperature\":-40,\"humidity\":85}\n", 6),
        ("esp32/data", None, None, b'{"temperature":30.0,"humidity":50}', 7),
        ("sensors/a/image", "a", 8, b'{"encoded_image":[1]}', 8),
        ("Sensors/a/telemetry", "a", 9, b'{"temperature":1,"humidity":2}', 9),
        ("sensors/a/telemetry", "a", 10, b"", 10),
    ]
    out = {r["message_id"]: r for r in tm.parse_telemetry(_messages(spark, rows)).collect()}
    assert sorted(out) == [0, 1, 2, 3, 4, 5, 6, 7, 10]
    assert [out[i]["status"] for i in (0, 1, 2, 3, 4, 5, 6, 7, 10)] == [
        "ok", "nan", "incomplete", "malformed", "malformed", "malformed", "ok", "ok", "malformed"
    ]
    assert out[0]["event_time"] == dt.datetime(2026, 3, 1, 21, 20, tzinfo=dt.timezone.utc).replace(tzinfo=None) or out[0]["event_time"].timestamp() == 1772400000
    assert math.isnan(out[1]["temperature"])
    assert out[2]["temperature"] is None and out[2]["humidity"] is None
    assert out[7]["device_id"] is None


def test_boundaries_and_dedupe(spark):
    # Made-up readings around the 30 degree limit, one redelivered.
    rows = [
        ("sensors/a/telemetry", "a", 1, b'{"device_id":"a","temperature":29.99,"humidity":1,"timestamp":1772400000}', 0),
        ("sensors/a/telemetry", "a", 2, b'{"device_id":"a","temperature":30.0,"humidity":1,"timestamp":1772400010}', 1),
        ("sensors/a/telemetry", "a", 3, b'{"device_id":"a","temperature":30.01,"humidity":1,"timestamp":1772400020}', 2),
        ("sensors/a/telemetry", "a", 3, b'{"device_id":"a","temperature":30.01,"humidity":1,"timestamp":1772400020}', 60),
        ("sensors/a/telemetry", "a", 4, b'{"device_id":"a","temperature":NaN,"humidity":1,"timestamp":1772400030}', 3),
    ]
    msgs = _messages(spark, rows)
    deduped = tm.dedupe_deliveries(tm.parse_telemetry(msgs))
    assert sorted(r.message_id for r in deduped.collect()) == [0, 1, 2, 4]
    cmds = tm.threshold_commands(tm.drop_invalid_readings(deduped))
    assert [r.command for r in cmds.orderBy("message_id").collect()] == ["OFF", "OFF", "ON"]


def test_alarm_summary_matches_brute_force(spark, data_dir):
    commands = tm.command_log(plans.valid_readings(spark, data_dir))
    got = {r.device_id: tuple(r)[1:] for r in plans.device_alarm_summary(commands, bucket_seconds=3600).collect()}
    pdf = commands.toPandas().sort_values(["device_id", "event_time", "seq", "message_id"])
    want = {}
    for device, g in pdf.groupby("device_id"):
        cmds = list(g.command)
        starts = sum(1 for i, c in enumerate(cmds) if c == "ON" and (i == 0 or cmds[i - 1] != "ON"))
        want[device] = (len(cmds), cmds.count("ON"), starts, cmds[-1])
    assert got == want


def test_throttle_matches_brute_force(spark):
    # Made-up reading times (milliseconds): the clock starts at 0, interval 3 s. The reading at
    # 6002 ms is kept here; a NaN reading there would be dropped afterwards by validation.
    times = [3000, 3001, 6001, 6002, 7000, 9003]
    base = pd.Timestamp(0, tz="UTC")
    rows = [(i, "d", i, base + pd.Timedelta(milliseconds=t), 1.0, 1.0) for i, t in enumerate(times)]
    df = spark.createDataFrame(
        [(a, b, c, d.to_pydatetime(), e, f) for a, b, c, d, e, f in rows],
        "message_id bigint, device_id string, seq bigint, event_time timestamp, temperature double, humidity double",
    )
    kept = sorted(r.message_id for r in tm.throttle_readings(df, 3.0, rows_per_group=2).collect())
    assert kept == [1, 3, 5]


def test_encode_round_trip(spark, data_dir):
    readings = plans.valid_readings(spark, data_dir)
    enc = tm.encode_telemetry_messages(readings)
    back = enc.select(
        "message_id", F.from_json("payload", "device_id string, temperature double, humidity double, timestamp long").alias("j")
    ).join(readings, "message_id")
    bad = back.where(
        (F.col("j.temperature") != F.round("temperature", 2))
        | (F.col("j.timestamp") != F.unix_seconds("event_time"))
        | (F.col("j.device_id") != F.col("device_id"))
    )
    assert bad.count() == 0


def test_prediction_messages_round_trip(spark, data_dir):
    from fleetlake.plans import alarm

    events = alarm.prediction_events(spark, data_dir, kinds=("lr",))
    msgs = tm.encode_prediction_messages(events)
    back = msgs.select(
        "message_id", "model", "topic",
        F.from_json("payload", "device_id string, model string, prediction int, probability double, timestamp long").alias("j"),
    ).join(events, ["message_id", "model"])
    bad = back.where(
        (F.col("j.device_id") != F.col("device_id"))
        | (F.col("j.prediction") != F.col("prediction"))
        | (F.abs(F.col("j.probability") - F.col("probability")) > 1e-12)
        | (F.col("j.timestamp") != F.col("timestamp"))
        | (F.col("topic") != F.concat(F.lit("sensors/"), F.col("device_id"), F.lit("/prediction")))
    )
    assert msgs.count() == events.where("device_id is not null").count()
    assert bad.count() == 0


def test_published_topics_are_few_files(spark, tmp_path):
    """Made-up readings of 40 devices, spread over all tasks."""
    body = '{"temperature":%d,"humidity":40}'
    rows = [(f"sensors/d{i % 40}/telemetry", f"d{i % 40}", i, (body % (25 + i % 10)).encode(), i) for i in range(2000)]
    _messages(spark, rows).repartition(4).write.parquet(str(tmp_path / "sensor_messages.parquet"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        published = plans.run_publish_commands(spark, str(tmp_path))
        assert published.count() == 2000 and published.select("topic").distinct().count() == 40
        assert len(published.inputFiles()) <= 40 + 8
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
