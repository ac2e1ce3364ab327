"""Signal processing on NumPy arrays, called inside Arrow batches (one clip or window per row).

Mel filterbank energies and MFCCs after Davis and Mermelstein (1980): Hamming window, power
spectrum, triangular filters on the mel scale 2595 * log10(1 + f / 700), log floor, orthonormal
DCT-II. Resampling is windowed-sinc (Kaiser) band-limited interpolation.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

FRAME = 320
STRIDE = 160
NFFT = 512
N_FILTERS = 32
N_COEFFS = 13
LOW_HZ = 300.0
HIGH_HZ = 8000.0
LOG_FLOOR = 1e-10
# Places of output instants between two samples whose filters are kept: 160 from 44.1 to 16 kHz.
MAX_KEPT_PLACES = 1000


def n_frames(n: int, frame: int = FRAME, stride: int = STRIDE) -> int:
    return 0 if n < frame else 1 + (n - frame) // stride


def _mel(f):
    return 2595.0 * np.log10(1.0 + np.asarray(f) / 700.0)


def _hz(m):
    return 700.0 * (10.0 ** (np.asarray(m) / 2595.0) - 1.0)


@lru_cache(maxsize=16)
def mel_filterbank(rate: int, n_filters: int = N_FILTERS, nfft: int = NFFT, low: float = LOW_HZ, high: float = HIGH_HZ):
    """(n_filters, nfft // 2 + 1) triangular filters evenly spaced on the mel scale."""
    high = min(high, rate / 2.0)
    edges = _hz(np.linspace(_mel(low), _mel(high), n_filters + 2))
    freqs = np.linspace(0.0, rate / 2.0, nfft // 2 + 1)
    bank = np.zeros((n_filters, len(freqs)))
    for i in range(n_filters):
        lo, mid, hi = edges[i], edges[i + 1], edges[i + 2]
        up = (freqs - lo) / (mid - lo)
        down = (hi - freqs) / (hi - mid)
        bank[i] = np.maximum(0.0, np.minimum(up, down))
    return bank


@lru_cache(maxsize=4)
def dct_matrix(n_in: int, n_out: int) -> np.ndarray:
    """Orthonormal DCT-II basis (n_out, n_in)."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2 * n_in)) * np.sqrt(2.0 / n_in)
    m[0] /= np.sqrt(2.0)
    return m


def power_frames(x: np.ndarray, frame: int = FRAME, stride: int = STRIDE, nfft: int = NFFT) -> np.ndarray:
    """Power spectrum of Hamming-windowed frames: (n_frames, nfft // 2 + 1)."""
    x = np.asarray(x, dtype=np.float64) / 32768.0
    count = n_frames(len(x), frame, stride)
    if count == 0:
        return np.zeros((0, nfft // 2 + 1))
    idx = np.arange(frame)[None, :] + stride * np.arange(count)[:, None]
    frames = x[idx] * np.hamming(frame)[None, :]
    spec = np.fft.rfft(frames, n=nfft, axis=1)
    return (spec.real**2 + spec.imag**2) / nfft


def _product(frames: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``frames @ basis.T``, summed in the same order for every frame: equal frames give equal rows,
    which a matrix product does not promise."""
    return np.stack([(frames * row).sum(axis=1) for row in basis], axis=1)


def mfe(x: np.ndarray, rate: int = 16000, n_filters: int = N_FILTERS) -> np.ndarray:
    """Log mel filterbank energies per frame: (n_frames, n_filters)."""
    energies = _product(power_frames(x), mel_filterbank(rate, n_filters))
    return np.log(np.maximum(energies, LOG_FLOOR))


def mfcc(x: np.ndarray, rate: int = 16000, n_coeffs: int = N_COEFFS, n_filters: int = N_FILTERS) -> np.ndarray:
    """MFCCs per frame: (n_frames, n_coeffs)."""
    return _product(mfe(x, rate, n_filters), dct_matrix(n_filters, n_coeffs))


def _taps(k: np.ndarray, rate_in: int, rate_out: int, half: int, beta: float) -> tuple[np.ndarray, np.ndarray]:
    """For the output instants ``k``: the input sample at or before each, and the filter around it."""
    ratio = min(1.0, rate_out / rate_in)
    t = k * (rate_in / rate_out)
    base = np.floor(t).astype(np.int64)
    tau = (t - base)[:, None] - np.arange(-half, half + 1)
    window = np.kaiser(2 * half + 1, beta)  # taps centred on each output instant
    w = np.interp(tau, np.linspace(-half - 1, half + 1, 2 * half + 1), window, left=0.0, right=0.0)
    return base, ratio * np.sinc(ratio * tau) * w


@lru_cache(maxsize=16)
def _first_taps(places: int, rate_in: int, rate_out: int, half: int, beta: float) -> tuple[np.ndarray, np.ndarray]:
    return _taps(np.arange(places), rate_in, rate_out, half, beta)


def resample(x: np.ndarray, rate_in: int, rate_out: int, zero_crossings: int = 64, beta: float = 8.6) -> np.ndarray:
    """Band-limited interpolation of ``x`` at instants k / rate_out, k < round(n * out / in).

    Output instants lie at ``rate_out / gcd`` different places between two samples. Where these are few, their
    filters are computed once for all clips of a rate.
    """
    x = np.asarray(x, dtype=np.float64)
    if rate_in == rate_out:
        return x.copy()
    n_out = int(round(len(x) * rate_out / rate_in))
    out = np.zeros(n_out)
    if n_out == 0:
        return out
    half = int(np.ceil(zero_crossings / min(1.0, rate_out / rate_in)))
    around = np.lib.stride_tricks.sliding_window_view(np.pad(x, half), 2 * half + 1)
    common = math.gcd(rate_in, rate_out)
    places, step = rate_out // common, rate_in // common
    rest = np.arange(n_out)
    if places <= MAX_KEPT_PLACES:
        base, taps = _first_taps(places, rate_in, rate_out, half, beta)
        for k in range(min(places, n_out)):
            own = out[k::places]
            own[:] = np.einsum("ij,j->i", around[base[k] :: step][: len(own)], taps[k])
        # Instants on a sample that rounding puts just before it.
        rest = rest[::places]
        rest = rest[np.floor(rest * (rate_in / rate_out)) < rest // places * step]
    for start in range(0, len(rest), 4096):
        k = rest[start : start + 4096]
        base, taps = _taps(k, rate_in, rate_out, half, beta)
        out[k] = np.einsum("ij,ij->i", around[base], taps)
    return out


def to_int16(x: np.ndarray) -> np.ndarray:
    return np.clip(np.round(x), -32768, 32767).astype(np.int16)


def pack_le16(samples) -> bytes:
    return np.asarray(samples, dtype="<i2").tobytes()


def unpack_le16(payload: bytes, max_samples: int | None = None) -> np.ndarray:
    usable = len(payload) // 2 * 2
    out = np.frombuffer(payload[:usable], dtype="<i2")
    return out[:max_samples] if max_samples is not None else out
