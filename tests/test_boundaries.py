"""Boundary cases of the message, audio, scoring and state operators on small made-up rows."""

import datetime as dt
import math
import struct
import tempfile

import numpy as np
from pyspark.sql import functions as F

from fleetlake.operators import corpus as cp
from fleetlake.operators import frames as fr
from fleetlake.operators import predictions as pr
from fleetlake.operators.device_state import DeviceStateTable
from fleetlake.sources.schemas import SCHEMAS
from fleetlake.streaming.audio_ingest import AudioIngest

T0 = dt.datetime(2026, 3, 1)


def _frames(spark, rows):
    """(frame_id, stream_id, seq, seconds, kind, payload) rows as an audio frame log of device d."""
    full = [(f, "d", s, q, T0 + dt.timedelta(seconds=t), k, p) for f, s, q, t, k, p in rows]
    return spark.createDataFrame(full, SCHEMAS["audio_frames"])


def _pcm(values):
    return struct.pack(f"<{len(values)}h", *values)


def test_rechunk_cuts_exact_slices_whatever_the_packets(spark):
    samples = list(range(-1050, 1050))  # 2100 made-up samples
    a = _frames(spark, [(1, 7, 1, 0, "binary", _pcm(samples[:1000])), (2, 7, 2, 1, "binary", _pcm(samples[1000:2000])),
                        (3, 7, 3, 2, "binary", _pcm(samples[2000:]))])
    b = _frames(spark, [(1, 7, 1, 0, "binary", _pcm(samples[:37])), (2, 7, 2, 1, "binary", _pcm(samples[37:1500])),
                        (3, 7, 4, 2, "binary", _pcm(samples[1500:])), (4, 7, 4, 3, "binary", _pcm([9] * 800))])
    for frames in (a, b):
        routed = fr.route_frames(frames).where("route = 'audio'")
        out = sorted((r.slice_no, list(r.samples)) for r in fr.rechunk_slices(routed, 1024).collect())
        assert [s for s, _ in out] == [1, 2]
        assert out[0][1] == samples[:1024] and out[1][1] == samples[1024:2048]


def test_decimation_reports_every_nth_after_warm_up(spark):
    slices = spark.createDataFrame([(1, n) for n in range(1, 18)], "stream_id bigint, slice_no bigint")
    assert [r.slice_no for r in fr.decimate_results(slices, 4).orderBy("slice_no").collect()] == [8, 12, 16]


def test_route_frames(spark):
    # Made-up text frames: a config, an empty object, a JSON array and a broken object.
    frames = _frames(spark, [(1, 1, 1, 0, "text", b'{"type": "config", "sample_rate": 16000}'),
                             (2, 1, 2, 0, "text", b"{}"), (3, 1, 3, 0, "text", b"[1]"),
                             (4, 1, 4, 0, "text", b"{"), (5, 1, 5, 0, "binary", b"\x01\x00")])
    got = {r.frame_id: r.route for r in fr.route_frames(frames).collect()}
    assert got == {1: "config", 2: "ignored", 3: "invalid", 4: "invalid", 5: "audio"}


def test_unpack_little_endian_and_odd_byte(spark):
    frames = _frames(spark, [(1, 1, 1, 0, "binary", bytes([0x00, 0x80, 0xFF, 0x7F, 0xFF, 0xFF, 0x01]))])
    row = fr.unpack_audio(fr.route_frames(frames)).first()
    assert list(row.samples) == [-32768, 32767, -1]


def test_pack_then_unpack_is_identity(spark):
    rng = np.random.default_rng(1)
    clips = spark.createDataFrame(
        [(i, [int(v) for v in rng.integers(-32768, 32768, 50)]) for i in range(5)], "clip_id bigint, samples array<smallint>"
    )
    packed = cp.pack_audio(clips)
    back = packed.select("clip_id", cp.unpack_pcm_udf(None)("payload").alias("s")).join(clips, "clip_id")
    assert all(list(r.s) == list(r.samples) for r in back.collect())


def test_to_pcm16_values(spark):
    df = spark.createDataFrame([([-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, float("nan")],)], "x array<double>")
    assert list(df.select(cp.to_pcm16(F.col("x")).alias("p")).first().p) == [-32768, -32768, -16384, 0, 16383, 32767, 0]


def test_top_class_ties_nan_and_percent(spark):
    rows = [(1, [1.0, 5.0, 5.0]), (2, [0.0, 0.0, 0.0]), (3, [float("nan"), 0.2]), (4, [float("nan")]), (5, [0.29, 0.1])]
    df = spark.createDataFrame(
        [(i, "r", "image", "d", i, T0, None, s) for i, s in rows], SCHEMAS["predictions"]
    )
    got = {r.prediction_id: (r.class_id, r.confidence_pct) for r in pr.top_class(df).collect()}
    assert got[1][0] == 1 and got[2][0] == 0 and got[3][0] == 1 and got[4] == (None, None)
    assert got[5] == (0, 29)


def test_gate_on_keyword(spark):
    frames = _frames(spark, [(1, 1, 1, 5, "binary", b""), (2, 1, 2, 10, "binary", b""), (3, 1, 3, 11, "binary", b""),
                             (4, 1, 4, -1, "binary", b"")])
    detections = spark.createDataFrame([("d", T0, 100)], "device_id string, ts timestamp, prediction_id bigint")
    got = sorted(r.frame_id for r in fr.gate_on_keyword(frames, detections, 10.0).collect())
    assert got == [1, 2]


def test_device_state_merge_is_idempotent(spark):
    folder = tempfile.mkdtemp(prefix="state-")
    schema = "message_id bigint, device_id string, seq bigint, event_time timestamp, command string"
    day1 = spark.createDataFrame([(1, "d", 1, T0, "ON"), (2, "d", 2, T0 + dt.timedelta(hours=1), "OFF")], schema)
    day2 = spark.createDataFrame([(3, "d", 3, T0 - dt.timedelta(hours=1), "ON")], schema)  # a late row
    table = DeviceStateTable(spark, folder)
    table.merge("1", day1)
    first = table.current().collect()
    table.merge("1", day1)
    assert table.current().collect() == first
    table.merge("2", day2)
    row = table.current().first()
    assert (row.state, row.readings, row.on_commands) == ("OFF", 3, 2)
    assert DeviceStateTable(spark, folder).current().collect() == table.current().collect()


def test_audio_stream_slices_equal_batch_with_reordered_frames(spark):
    root = tempfile.mkdtemp(prefix="audio-")
    rng = np.random.default_rng(3)
    packets = [[int(v) for v in rng.integers(-2000, 2000, int(n))] for n in rng.integers(37, 1500, 12)]
    rows = [(i, 9, i, i * 0.05, "binary", _pcm(p)) for i, p in enumerate(packets)]
    order = [0, 2, 1, 3, 4, 6, 5, 7, 8, 9, 11, 10]  # slightly out of order, as frames may land
    job = AudioIngest(spark, root + "/out", size=1024, reorder_seconds=1)
    landing = root + "/landing"
    for chunk in (order[:5], order[5:]):
        _frames(spark, [rows[i] for i in chunk]).coalesce(1).write.mode("append").parquet(landing)
        job.start(landing, root + "/checkpoint").awaitTermination()
    job.drain()
    got = sorted((r.slice_no, list(r.samples)) for r in job.table().collect())
    routed = fr.route_frames(_frames(spark, rows)).where("route = 'audio'")
    want = sorted((r.slice_no, list(r.samples)) for r in fr.rechunk_slices(routed, 1024).collect())
    assert got == want and len(want) == sum(map(len, packets)) // 1024
    assert not math.isnan(float(len(got)))


def test_latest_windows_are_the_last_slices_of_each_stream(spark):
    from fleetlake.operators import spotting as sp

    # Made-up slices of two streams, four samples each, numbered from 1.
    rows = [(s, n, "d", [s * 1000 + n * 10 + i for i in range(4)]) for s, count in ((1, 6), (2, 3)) for n in range(1, count + 1)]
    slices = spark.createDataFrame(rows, "stream_id bigint, slice_no bigint, device_id string, samples array<smallint>")
    got = {(r.stream_id, r.slice_no): list(r.samples) for r in sp.latest_windows(slices, 4).collect()}
    by_key = {(s, n): smp for s, n, _, smp in rows}
    want = {
        (s, n): [v for k in range(n - 3, n + 1) for v in by_key[(s, k)]]
        for s, n, _, _ in rows if n >= 4
    }
    assert got == want


def test_prediction_monitor_stream_equals_batch(spark):
    from fleetlake.operators import metrics as mt
    from fleetlake.streaming.monitoring import PredictionMonitor

    root = tempfile.mkdtemp(prefix="monitor-")
    # Made-up logged scores over two days: a copy landing in a later file, a NaN vector and an
    # all-zero vector.
    rows = [
        (1, "r1", "alarm", "d", 1, T0 + dt.timedelta(hours=1), 1, [0.2, 0.8]),
        (2, "r1", "alarm", "d", 2, T0 + dt.timedelta(hours=2), 0, [float("nan"), 0.1]),
        (3, "r1", "alarm", "d", 3, T0 + dt.timedelta(hours=30), None, [0.0, 0.0]),
        (4, "r2", "image", "e", 4, T0 + dt.timedelta(hours=31), 3, [0.1] * 3 + [0.7] + [0.0] * 6),
    ]
    files_ = [[rows[0], rows[1]], [rows[2], rows[0]], [rows[3]]]
    job = PredictionMonitor(spark, root + "/out")
    landing = root + "/landing"
    for part in files_:
        spark.createDataFrame(part, SCHEMAS["predictions"]).coalesce(1).write.mode("append").parquet(landing)
        job.start(landing, root + "/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in job.table().collect())
    want = sorted(tuple(r) for r in mt.monitor_predictions(spark.createDataFrame(rows, SCHEMAS["predictions"])).collect())
    assert got == want
