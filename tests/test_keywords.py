"""Keyword models on made-up clips: every class is a tone of its own in noise, so held-out speakers can tell."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.operators import corpus, spotting
from fleetlake.plans import keyword_models, keywords, voice_report
from fleetlake.sources.schemas import AUDIO_CLIPS, SCHEMAS

TONES = {"enable": 400, "disable": 900, "marvin": 1700, "noise": None}
CLASSES = ["enable", "disable", "unknown", "noise"]


def _sound(rng, tone, n=16000):
    wave = rng.normal(0, 600, n)
    if tone:
        wave += 6000 * np.sin(2 * np.pi * tone * rng.uniform(0.97, 1.03) * np.arange(n) / 16000 + rng.uniform(0, 6))
    return [int(v) for v in wave]


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng, rows = np.random.default_rng(4), []
    for speaker in range(24):
        for label, tone in TONES.items():
            row = (len(rows), f"corpus/{label}/s{speaker}_1.wav", label, f"s{speaker}", "recorded", 16000, 16, 1)
            rows.append((*row, dt.datetime(2026, 3, 1), _sound(rng, tone)))
    folder = str(tmp_path_factory.mktemp("clips"))
    spark.createDataFrame(rows, AUDIO_CLIPS).write.parquet(folder + "/audio_clips.parquet")
    return folder


def test_held_out_speakers_and_streams_are_understood(spark, corpus_dir):
    windows = keyword_models.run_train_keyword_model(spark, corpus_dir)
    truth = keywords.labelled(spark, corpus_dir).select("clip_id", F.col("class_id").alias("truth"), "split")
    tested = windows.join(truth, "clip_id").collect()
    assert len(tested) >= 8 and all(r.split == "test" for r in tested)
    assert sum(r.class_id == r.truth for r in tested) >= 0.9 * len(tested)

    model, rng = keyword_models.keyword_model(spark, corpus_dir), np.random.default_rng(9)
    sounds = {stream: _sound(rng, tone) for stream, tone in enumerate(TONES.values())}
    slices = [(s, k + 1, "d", wave[4000 * k : 4000 * (k + 1)]) for s, wave in sounds.items() for k in range(4)]
    slices = spark.createDataFrame(slices, "stream_id bigint, slice_no bigint, device_id string, samples array<smallint>")
    names = spark.createDataFrame(list(enumerate(CLASSES)), "class_id int, class_name string")
    heard = spotting.classify_windows(spotting.latest_windows(slices), model.net, model.mean, model.std, names).collect()
    assert {r.stream_id: r.keyword for r in heard} == dict(enumerate(CLASSES))


def test_augmented_copies_are_seeded(spark, corpus_dir):
    clips = keywords.labelled(spark, corpus_dir).where("clip_id < 4").select("clip_id", "class_name", "samples")
    first = {(r.clip_id, r["copy"]): r for r in corpus.augment_audio(clips, 3, 1).collect()}
    again = {(r.clip_id, r["copy"]): r for r in corpus.augment_audio(clips, 3, 1).collect()}
    assert len(first) == 12 and first == again
    plain = {r.clip_id: r.samples for r in clips.collect()}
    assert all(r.samples != plain[r.clip_id] and len(r.samples) == 16000 for r in first.values())


def test_sessions_at_any_sample_rate(spark, corpus_dir, tmp_path):
    """Made-up streams that hear one tone for 3 s, pause, and hear another for 2 s, in packets of 0.1 s."""
    rng, rows, start = np.random.default_rng(2), [], dt.datetime(2026, 3, 1)
    for stream, rate in enumerate([8000, 16000, 48000, None]):
        if rate:
            config = b'{"type":"config","sample_rate":%d}' % rate
            rows.append((1000 * stream, "d", stream, 0, start, "text", config))
        n = (rate or 16000) // 10
        for packet in range(50):
            tone = TONES["enable"] if packet < 30 else TONES["disable"]
            wave = 6000 * np.sin(2 * np.pi * tone * np.arange(packet * n, packet * n + n) / (10 * n)) + rng.normal(0, 600, n)
            time = start + dt.timedelta(seconds=packet / 10 + (0 if packet < 30 else 20))
            rows.append((1000 * stream + packet + 1, "d", stream, packet + 1, time, "binary", wave.astype("<i2").tobytes()))
        rows.append((1000 * stream + 99, "d", stream, 99, start + dt.timedelta(minutes=5), "text", b"{}"))
    frames = spark.createDataFrame(rows + rows[5:9], SCHEMAS["audio_frames"])
    keyword_models.save_keyword_model(spark, keyword_models.keyword_model(spark, corpus_dir), str(tmp_path / "model"))
    report = voice_report.report_sessions(spark, frames, str(tmp_path / "model"), str(tmp_path)).collect()
    found = {(r.stream_id, (r.session_start - start).seconds): r for r in report}
    assert len(found) == len(report) == 12
    for stream in range(4):
        # Slices 4 to 12 end in the first session, 13 to 20 in the second; 8, 12, 16 and 20 are reported.
        first, second, silent = (found[stream, seconds] for seconds in (0, 23, 300))
        assert (first.windows, first.reported, second.windows, second.reported) == (9, 2, 8, 2)
        # Sound at 8 kHz has nothing above 4 kHz, unlike all that this model learned from.
        if stream:
            assert (first.keywords, second.keywords) == (["enable", "enable"], ["disable", "disable"])
            assert 0.5 <= first.confident_share <= 1
        assert (silent.windows, silent.reported, silent.keywords, silent.confident_share) == (0, 0, [], None)
    for window in spotting.stream_windows(frames).where("slice_no <= 12 or slice_no >= 16").collect():
        loudest = np.argmax(np.abs(np.fft.rfft(window.samples)))  # in Hz, as a window is one second at 16 kHz
        assert len(window.samples) == 16000 and loudest == TONES["enable" if window.slice_no <= 12 else "disable"]
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 4 * 17
