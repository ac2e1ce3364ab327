"""Audio resampling, features and quantisation against exact signals and stated tolerances."""

import math

import numpy as np
import pyarrow as pa

from fleetlake.functions import dsp
from fleetlake.operators import corpus as cp
from fleetlake.plans import image_models


def _tone(rate, seconds, freq, amp=10000.0, phase=0.3):
    t = np.arange(int(round(rate * seconds))) / rate
    return amp * np.sin(2 * np.pi * freq * t + phase)


def test_resampling_matches_the_band_limited_signal(spark):
    # Made-up tones below 0.45 of the lower rate, at three source rates.
    cases = [(1, 8000, 440.0), (2, 44100, 1000.0), (3, 16000, 300.0), (4, 8000, 3000.0)]
    rows = [(cid, rate, 1, [int(v) for v in np.round(_tone(rate, 1.0, f))]) for cid, rate, f in cases]
    clips = spark.createDataFrame(rows, "clip_id bigint, sample_rate int, channels int, samples array<smallint>")
    out = {r.clip_id: r for r in cp.resample_audio(clips, 16000).collect()}
    for cid, rate, freq in cases:
        got = np.asarray(out[cid].samples, dtype=np.float64)
        assert len(got) == round(len(rows[cid - 1][3]) * 16000 / rate)
        if rate == 16000:
            assert list(out[cid].samples) == rows[cid - 1][3]
            continue
        want = _tone(16000, len(got) / 16000, freq)[: len(got)]
        edge = 160  # 10 ms at 16 kHz
        rms = math.sqrt(np.mean((got[edge:-edge] - want[edge:-edge]) ** 2))
        assert rms <= 0.01 * 32768, (cid, rms)
        assert got.min() >= -32768 and got.max() <= 32767


def test_feature_frames_follow_the_frame_layout(spark):
    rng = np.random.default_rng(5)
    rows = [
        (1, 0, 16000, [int(v) for v in rng.integers(-3000, 3000, 16000)]),
        (2, 0, 16000, [0] * 16000),
        (3, 0, 16000, [int(v) for v in rng.integers(-3000, 3000, 8000)]),
    ]
    windows = spark.createDataFrame(rows, "clip_id bigint, window_index int, sample_rate int, samples array<smallint>")
    for kind, width in (("mfcc", 13), ("mfe", None)):
        out = {r.clip_id: r for r in cp.audio_features(windows, kind).collect()}
        assert out[1].n_frames == 99 and out[3].n_frames == 1 + (8000 - 320) // 160
        for r in out.values():
            assert len(r.features) == r.n_frames
            assert all(all(math.isfinite(v) for v in frame) for frame in r.features)
            if width:
                assert all(len(frame) == width for frame in r.features)
        silent = out[2].features
        assert all(list(frame) == list(silent[0]) for frame in silent)


def test_quantisation_keeps_accuracy_and_shrinks_weights(spark, data_dir):
    rows = {r.precision: r for r in image_models.run_quantization_impact(spark, data_dir).collect()}
    assert set(rows) == {"float32", "int16", "int8"}
    assert abs(rows["float32"].size_kb / rows["int16"].size_kb - 2) < 1e-9
    assert abs(rows["float32"].size_kb / rows["int8"].size_kb - 4) < 1e-9
    assert rows["int8"].drop <= 0.05
    assert rows["float32"].drop == 0.0


def test_long_batches_are_converted_in_pieces():
    payloads = [None if i % 7 == 0 else int(i).to_bytes(2, "little") * 3 for i in range(1000)]
    pieces = list(cp.unpack_pcm_udf(None).func(iter([pa.array(payloads, pa.binary())])))
    assert max(map(len, pieces)) <= 64
    assert pa.chunked_array(pieces).to_pylist() == [None if p is None else [i] * 3 for i, p in enumerate(payloads)]


def test_filters_of_a_sample_rate_are_computed_once(monkeypatch):
    computed, sinc = [], np.sinc
    monkeypatch.setattr(np, "sinc", lambda t: computed.append(np.size(t)) or sinc(t))
    for clip in range(5):
        tone = 9000 * np.sin(2 * np.pi * (300 + clip) * np.arange(11000) / 11000)
        heard = dsp.resample(tone, 11000, 16000)
        expected = 9000 * np.sin(2 * np.pi * (300 + clip) * np.arange(16000) / 16000)
        assert np.abs(heard - expected)[500:-500].max() < 9
    # 16 places between two samples, each with 64 samples to either side.
    assert sum(computed) <= 16 * 129
