"""Small feed-forward networks in NumPy, used inside Spark tasks.

Layers: dense, 1-D and 2-D convolution (valid padding), max pooling, ReLU, dropout and a
softmax output trained with sparse cross-entropy and Adam. A network is a list of layer specs
plus a flat list of parameter arrays, so weights travel between the driver and tasks as a
handful of arrays.
"""

from __future__ import annotations

import io

import numpy as np

# Layer specs: ("dense", units), ("conv1d", filters, kernel), ("conv2d", filters, kernel),
# ("pool1d", size), ("pool2d", size), ("relu",), ("dropout", rate), ("flatten",).
MLP_784 = [("flatten",), ("dense", 256), ("relu",), ("dense", 128), ("relu",), ("dense", 10)]
CNN_28 = [
    ("conv2d", 16, 3), ("relu",), ("pool2d", 2),
    ("conv2d", 32, 3), ("relu",), ("pool2d", 2),
    ("flatten",), ("dense", 64), ("relu",), ("dense", 10),
]
KEYWORD_CNN1D = [
    ("conv1d", 8, 3), ("relu",), ("pool1d", 2), ("dropout", 0.25),
    ("conv1d", 16, 3), ("relu",), ("pool1d", 2), ("dropout", 0.25),
    ("flatten",), ("dense", 64), ("relu",), ("dropout", 0.25), ("dense", 4),
]


def init_params(spec, input_shape, seed: int = 0):
    """Glorot-uniform weights and zero biases for ``spec`` on inputs of ``input_shape``."""
    rng = np.random.default_rng(seed)
    shape = tuple(input_shape)
    params = []
    for layer in spec:
        kind = layer[0]
        if kind == "dense":
            fan_in = int(np.prod(shape))
            lim = np.sqrt(6.0 / (fan_in + layer[1]))
            params += [rng.uniform(-lim, lim, (fan_in, layer[1])).astype(np.float32), np.zeros(layer[1], np.float32)]
            shape = (layer[1],)
        elif kind == "conv2d":
            h, w, c = shape
            f, k = layer[1], layer[2]
            lim = np.sqrt(6.0 / (k * k * c + k * k * f))
            params += [rng.uniform(-lim, lim, (k * k * c, f)).astype(np.float32), np.zeros(f, np.float32)]
            shape = (h - k + 1, w - k + 1, f)
        elif kind == "conv1d":
            t, c = shape
            f, k = layer[1], layer[2]
            lim = np.sqrt(6.0 / (k * c + k * f))
            params += [rng.uniform(-lim, lim, (k * c, f)).astype(np.float32), np.zeros(f, np.float32)]
            shape = (t - k + 1, f)
        elif kind == "pool2d":
            s = layer[1]
            shape = (shape[0] // s, shape[1] // s, shape[2])
        elif kind == "pool1d":
            s = layer[1]
            shape = (shape[0] // s, shape[1])
        elif kind == "flatten":
            shape = (int(np.prod(shape)),)
    return params


def n_params(params) -> int:
    return int(sum(p.size for p in params))


def _patches2d(x, k):
    n, h, w, c = x.shape
    s = x.strides
    view = np.lib.stride_tricks.as_strided(
        x, (n, h - k + 1, w - k + 1, k, k, c), (s[0], s[1], s[2], s[1], s[2], s[3]), writeable=False
    )
    return view.reshape(n, h - k + 1, w - k + 1, k * k * c)


def _patches1d(x, k):
    n, t, c = x.shape
    s = x.strides
    view = np.lib.stride_tricks.as_strided(x, (n, t - k + 1, k, c), (s[0], s[1], s[1], s[2]), writeable=False)
    return view.reshape(n, t - k + 1, k * c)


def forward(spec, params, x, train: bool = False, rng=None, act_hook=None):
    """Logits of ``x`` and the cache needed by ``backward``. ``act_hook(i, a)`` may replace the
    output of layer ``i`` (used to simulate quantised activations)."""
    cache = []
    p = 0
    for i, layer in enumerate(spec):
        kind = layer[0]
        if kind == "dense":
            w, b = params[p], params[p + 1]
            p += 2
            cache.append(x)
            x = x @ w + b
        elif kind in ("conv2d", "conv1d"):
            w, b = params[p], params[p + 1]
            p += 2
            cols = _patches2d(np.ascontiguousarray(x), layer[2]) if kind == "conv2d" else _patches1d(np.ascontiguousarray(x), layer[2])
            cache.append((x.shape, cols))
            x = cols @ w + b
        elif kind == "relu":
            cache.append(x > 0)
            x = np.maximum(x, 0)
        elif kind == "dropout":
            if train:
                keep = (rng.random(x.shape) >= layer[1]).astype(x.dtype) / (1.0 - layer[1])
                cache.append(keep)
                x = x * keep
            else:
                cache.append(None)
        elif kind == "pool2d":
            s = layer[1]
            n, h, w_, c = x.shape
            hh, ww = h // s, w_ // s
            xr = x[:, : hh * s, : ww * s, :].reshape(n, hh, s, ww, s, c)
            out = xr.max(axis=(2, 4))
            mask = xr == out[:, :, None, :, None, :]
            cache.append((x.shape, mask))
            x = out
        elif kind == "pool1d":
            s = layer[1]
            n, t, c = x.shape
            tt = t // s
            xr = x[:, : tt * s, :].reshape(n, tt, s, c)
            out = xr.max(axis=2)
            mask = xr == out[:, :, None, :]
            cache.append((x.shape, mask))
            x = out
        elif kind == "flatten":
            cache.append(x.shape)
            x = x.reshape(len(x), -1)
        if act_hook is not None:
            x = act_hook(i, x)
    return x, cache


def softmax(z):
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def backward(spec, params, cache, grad):
    """Gradients of the parameters given d(loss)/d(logits)."""
    grads = [None] * len(params)
    p = len(params)
    for layer, c in zip(reversed(spec), reversed(cache)):
        kind = layer[0]
        if kind == "dense":
            p -= 2
            w = params[p]
            grads[p] = c.T @ grad
            grads[p + 1] = grad.sum(axis=0)
            grad = grad @ w.T
        elif kind in ("conv2d", "conv1d"):
            p -= 2
            w = params[p]
            in_shape, cols = c
            k = layer[2]
            g2 = grad.reshape(-1, grad.shape[-1])
            grads[p] = cols.reshape(-1, cols.shape[-1]).T @ g2
            grads[p + 1] = g2.sum(axis=0)
            dcols = (grad @ w.T)
            dx = np.zeros(in_shape, dtype=grad.dtype)
            if kind == "conv2d":
                n, h, w_, ch = in_shape
                dcols = dcols.reshape(n, h - k + 1, w_ - k + 1, k, k, ch)
                for a in range(k):
                    for b in range(k):
                        dx[:, a : a + h - k + 1, b : b + w_ - k + 1, :] += dcols[:, :, :, a, b, :]
            else:
                n, t, ch = in_shape
                dcols = dcols.reshape(n, t - k + 1, k, ch)
                for a in range(k):
                    dx[:, a : a + t - k + 1, :] += dcols[:, :, a, :]
            grad = dx
        elif kind == "relu":
            grad = grad * c
        elif kind == "dropout":
            if c is not None:
                grad = grad * c
        elif kind == "pool2d":
            in_shape, mask = c
            s = layer[1]
            n, h, w_, ch = in_shape
            hh, ww = h // s, w_ // s
            g = mask * grad[:, :, None, :, None, :] / np.maximum(mask.sum(axis=(2, 4), keepdims=True), 1)
            dx = np.zeros(in_shape, dtype=grad.dtype)
            dx[:, : hh * s, : ww * s, :] = g.reshape(n, hh * s, ww * s, ch)
            grad = dx
        elif kind == "pool1d":
            in_shape, mask = c
            s = layer[1]
            n, t, ch = in_shape
            tt = t // s
            g = mask * grad[:, :, None, :] / np.maximum(mask.sum(axis=2, keepdims=True), 1)
            dx = np.zeros(in_shape, dtype=grad.dtype)
            dx[:, : tt * s, :] = g.reshape(n, tt * s, ch)
            grad = dx
        elif kind == "flatten":
            grad = grad.reshape(c)
    return grads


def train_epoch(spec, params, x, y, lr: float, batch: int, seed: int, adam_state=None, weights=None):
    """One epoch of mini-batch Adam on (x, y); returns params, Adam state, loss sum, correct."""
    rng = np.random.default_rng(seed)
    if adam_state is None:
        adam_state = {"t": 0, "m": [np.zeros_like(q) for q in params], "v": [np.zeros_like(q) for q in params]}
    b1, b2, eps = 0.9, 0.999, 1e-7
    order = rng.permutation(len(x))
    loss_sum, correct = 0.0, 0
    for start in range(0, len(x), batch):
        idx = order[start : start + batch]
        xb, yb = x[idx], y[idx]
        wb = None if weights is None else weights[idx]
        logits, cache = forward(spec, params, xb, train=True, rng=rng)
        prob = softmax(logits.astype(np.float64))
        picked = np.clip(prob[np.arange(len(yb)), yb], 1e-7, 1.0)
        per = -np.log(picked)
        loss_sum += float(per.sum() if wb is None else (per * wb).sum())
        correct += int((prob.argmax(axis=1) == yb).sum())
        g = prob.copy()
        g[np.arange(len(yb)), yb] -= 1.0
        if wb is not None:
            g *= wb[:, None]
        g = (g / len(yb)).astype(np.float32)
        grads = backward(spec, params, cache, g)
        adam_state["t"] += 1
        t = adam_state["t"]
        for i, gr in enumerate(grads):
            m, v = adam_state["m"][i], adam_state["v"][i]
            m *= b1
            m += (1 - b1) * gr
            v *= b2
            v += (1 - b2) * gr * gr
            mhat = m / (1 - b1**t)
            vhat = v / (1 - b2**t)
            params[i] = (params[i] - lr * mhat / (np.sqrt(vhat) + eps)).astype(np.float32)
    return params, adam_state, loss_sum, correct


def predict_proba(spec, params, x, act_hook=None):
    logits, _ = forward(spec, params, x, act_hook=act_hook)
    return softmax(logits.astype(np.float64))


def to_bytes(params) -> bytes:
    buf = io.BytesIO()
    np.savez(buf, *params)
    return buf.getvalue()


def from_bytes(data: bytes):
    with np.load(io.BytesIO(data)) as z:
        return [z[f"arr_{i}"] for i in range(len(z.files))]
