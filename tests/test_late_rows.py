"""Streams whose files land in random order, hours late, equal the batch jobs. All rows are made up."""

import datetime as dt
import random
import struct

import pytest

from fleetlake.functions import nn
from fleetlake.operators import frames, images, metrics, networks
from fleetlake.sources.schemas import SCHEMAS, SENSOR_MESSAGES
from fleetlake.streaming.audio_ingest import AudioIngest
from fleetlake.streaming.image_offload import ImageOffload, image_replies
from fleetlake.streaming.monitoring import PredictionMonitor

START = dt.datetime(2026, 3, 1)


def _run(spark, job, root, rows, schema, seed, n_files=4):
    """Lands the rows file by file in random order; every file is a restart, and half-way comes a drain."""
    rng = random.Random(seed)
    rows = rows + rng.sample(rows, len(rows) // 5)  # copies
    rng.shuffle(rows)
    for i in range(n_files):
        spark.createDataFrame(rows[i::n_files], schema).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        job.start(f"{root}/landing", f"{root}/checkpoint").awaitTermination()
        if hasattr(job, "drain") and i in (n_files // 2, n_files - 1):
            job.drain()
    return job.table()


def _same(got, want):
    assert got.columns == want.columns
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


@pytest.mark.parametrize("seed", [1, 2])
def test_audio(spark, tmp_path, seed):
    rng, rows = random.Random(7), []
    for stream in range(3):
        for seq in range(30):
            samples = [rng.randint(-2000, 2000) for _ in range(rng.randint(20, 400))]
            time = START + dt.timedelta(hours=stream, seconds=20 * seq)
            for again in range(1 + (seq % 11 == 3)):  # some frames are sent again under a new id
                frame = struct.pack(f"<{len(samples)}h", *samples)
                rows.append((1000 * stream + 2 * seq + again, "d", stream, seq, time, "binary", frame))
    schema = SCHEMAS["audio_frames"]
    job = AudioIngest(spark, str(tmp_path / "out"), size=256)
    got = _run(spark, job, tmp_path, rows, schema, seed)
    routed = frames.route_frames(spark.createDataFrame(rows, schema)).where("route = 'audio'")
    _same(got, frames.rechunk_slices(routed, 256))


def test_audio_batches_read_no_earlier_frames(spark, tmp_path, monkeypatch):
    """Frames behind their stream's position are told from repeats when the table is read, not in each batch."""
    schema = SCHEMAS["audio_frames"]

    def frame(frame_id, stream, seq, value):
        return frame_id, "d", stream, seq, START + dt.timedelta(seconds=seq or 0), "binary", struct.pack("<4h", *[value] * 4)

    first = [frame(10 * seq + 5, stream, seq, seq) for stream in (1, 2) for seq in range(8)]
    repeats = [first[2], frame(99, 1, 3, 70), frame(98, None, 1, 71), frame(97, 1, None, 72)]
    lower_id = [frame(1, 2, 4, 73)]
    job, landed = AudioIngest(spark, str(tmp_path / "out"), size=8, reorder_seconds=0), []
    for batch_id, (rows, late) in enumerate([(first, []), (repeats, []), (lower_id, [2])]):
        with monkeypatch.context() as batch:
            batch.setattr(job, "_frames", lambda: pytest.fail("a batch read earlier frames"))
            job.process(spark.createDataFrame(rows, schema), batch_id)
        landed += rows
        assert [r.stream_id for r in job._late_streams().collect()] == late
        routed = frames.route_frames(spark.createDataFrame(landed, schema)).where("stream_id IS NOT NULL AND seq IS NOT NULL")
        _same(job.table(), frames.rechunk_slices(routed, 8))


def test_image_replies(spark, tmp_path):
    rng, rows = random.Random(3), []
    for i in range(40):
        pixels = ",".join(str(rng.randint(-128, 127)) for _ in range(784 if i % 6 else 783))
        time = START + dt.timedelta(hours=i)
        rows.append((i, f"sensors/d{i % 3}/image", f"d{i % 3}", i, time, time, 0, f'{{"encoded_image":[{pixels}]}}'.encode()))
    spec = [("dense", 10)]
    net = networks.Network(spec, (784,), nn.init_params(spec, (784,)))
    names = spark.createDataFrame([(i, f" name {i} ") for i in range(10)], "class_id int, class_name string")
    job = ImageOffload(spark, str(tmp_path / "out"), net, names)
    got = _run(spark, job, tmp_path, rows, SENSOR_MESSAGES, 1)
    decoded = images.decode_image_messages(spark.createDataFrame(rows, SENSOR_MESSAGES))
    _same(got, image_replies(decoded, net, names).select(*got.columns))


def test_monitoring(spark, tmp_path):
    rng, rows = random.Random(4), []
    for i in range(200):
        scores = rng.choice([[0.25, 0.75], [0.5, 0.5], [0.0, 0.0], [float("nan"), 0.5]])
        rows.append((i, f"r{i % 3}", "alarm", "d", i, START + dt.timedelta(hours=i), rng.choice([0, 1, None]), scores))
    got = _run(spark, PredictionMonitor(spark, str(tmp_path / "out")), tmp_path, rows, SCHEMAS["predictions"], 1)
    _same(got, metrics.monitor_predictions(spark.createDataFrame(rows, SCHEMAS["predictions"])))
