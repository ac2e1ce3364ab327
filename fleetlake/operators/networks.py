"""Data-parallel network training and batched inference on Spark.

Training is synchronous model averaging (McMahan et al., 2017): each epoch the current weights
and Adam moments go to every shard, each shard runs one epoch of mini-batch Adam inside a
``mapInPandas`` task, and the results are averaged by row count. Shards are fixed by a hash of
the row key, so reruns give the same model. Inference uses ``predict_batch_udf``: Arrow batches,
model set up once per Python worker.
"""

from __future__ import annotations

import ast
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from fleetlake.functions import nn

ROWS_PER_SHARD = 20_000
SHARDS_PER_MERGE = 8
_SHARD = "n bigint, loss double, correct bigint, state binary"


@dataclass
class Network:
    spec: list
    input_shape: tuple
    params: list
    history: list = field(default_factory=list)

    @property
    def n_params(self) -> int:
        return nn.n_params(self.params)


def _epoch_fn(spec, input_shape, blob: bytes, lr: float, batch: int, seed: int, weighted: bool):
    def run(batches):
        frames = list(batches)
        pdf = pd.concat(frames, ignore_index=True) if frames else pd.DataFrame(columns=["x", "y", "w"])
        state = nn.from_bytes(blob)
        k = (len(state) - 1) // 3
        params, m, v, t = state[:k], state[k : 2 * k], state[2 * k : 3 * k], int(state[-1][0])
        if len(pdf) == 0:
            return
        x = np.stack(pdf["x"].to_numpy()).astype(np.float32).reshape((len(pdf),) + tuple(input_shape))
        y = pdf["y"].to_numpy().astype(np.int64)
        w = pdf["w"].to_numpy().astype(np.float64) if weighted else None
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        adam = {"t": t, "m": m, "v": v}
        params, adam, loss, correct = nn.train_epoch(spec, params, x, y, lr, batch, seed * 7919 + part, adam, w)
        payload = nn.to_bytes(params + adam["m"] + adam["v"] + [np.array([adam["t"]], dtype=np.float64)])
        yield pd.DataFrame({"n": [len(pdf)], "loss": [loss], "correct": [correct], "state": [payload]})

    return run


def _merge_shards(batches):
    """One row for the shards of a task: their models and moments averaged by row count."""
    total, states, sums, steps = 0, None, np.zeros(2), 0
    for pdf in batches:
        for n, loss, correct, blob in pdf[["n", "loss", "correct", "state"]].itertuples(index=False):
            state = nn.from_bytes(blob)
            weighted = [a.astype(np.float64) * n for a in state[:-1]]
            states = weighted if states is None else [a + b for a, b in zip(states, weighted)]
            total, sums, steps = total + n, sums + (loss, correct), max(steps, state[-1][0])
    if total:
        blob = nn.to_bytes([(a / total).astype(np.float32) for a in states] + [np.array([steps], dtype=np.float64)])
        yield pd.DataFrame({"n": [total], "loss": [sums[0]], "correct": [int(sums[1])], "state": [blob]})


def train_network(
    data: DataFrame,
    x: Column,
    y: Column,
    key: Column,
    spec,
    input_shape,
    epochs: int,
    batch: int = 64,
    lr: float = 0.001,
    seed: int = 42,
    weight: Column | None = None,
    rows_per_shard: int = ROWS_PER_SHARD,
    init: Network | None = None,
) -> Network:
    """Train ``spec`` on rows (x: flat float array, y: class id) by synchronous model averaging.

    The shards' models are averaged in a tree of tasks, so one row reaches the driver each epoch,
    however many shards there are. ``init`` starts from a trained network's weights (fine-tuning).
    """
    cols = [x.cast("array<float>").alias("x"), y.cast("int").alias("y"), (weight if weight is not None else F.lit(1.0)).alias("w")]
    rows = data.select(key.alias("_key"), *cols)
    n = rows.count()
    shards = max(1, math.ceil(n / rows_per_shard))
    rows = rows.repartition(shards, "_key").sortWithinPartitions("_key").drop("_key").persist()
    params = [p.copy() for p in init.params] if init is not None else nn.init_params(spec, input_shape, seed)
    m = [np.zeros_like(p) for p in params]
    v = [np.zeros_like(p) for p in params]
    t = 0
    history = []
    try:
        for epoch in range(epochs):
            blob = nn.to_bytes(params + m + v + [np.array([t], dtype=np.float64)])
            fn = _epoch_fn(spec, input_shape, blob, lr, batch, seed + epoch, weight is not None)
            out, parts = rows.mapInPandas(fn, _SHARD), shards
            while parts > 1:
                parts = math.ceil(parts / SHARDS_PER_MERGE)
                out = out.repartition(parts).mapInPandas(_merge_shards, _SHARD)
            done = out.first()
            state, k = nn.from_bytes(done["state"]), len(params)
            params = [a.astype(np.float32) for a in state[:k]]
            m, v, t = state[k : 2 * k], state[2 * k : 3 * k], int(state[-1][0])
            history.append({"epoch": epoch + 1, "loss": done["loss"] / done["n"], "accuracy": done["correct"] / done["n"]})
    finally:
        rows.unpersist()
    return Network(spec, tuple(input_shape), params, history)


def probabilities_udf(net: Network, batch_size: int = 256, act_hook_factory=None):
    """A ``predict_batch_udf`` that maps a flat float array column to class probabilities."""
    spec, shape, blob = net.spec, net.input_shape, nn.to_bytes(net.params)

    def make_predict_fn():
        params = nn.from_bytes(blob)
        hook = act_hook_factory() if act_hook_factory else None

        def predict(inputs: np.ndarray) -> np.ndarray:
            x = np.asarray(inputs, dtype=np.float32).reshape((len(inputs),) + tuple(shape))
            return nn.predict_proba(spec, params, x, act_hook=hook)

        return predict

    flat = int(np.prod(shape))
    udf = predict_batch_udf(
        make_predict_fn, return_type=ArrayType(DoubleType()), batch_size=batch_size, input_tensor_shapes=[[flat]]
    )
    return lambda col: udf(F.col(col).cast("array<float>") if isinstance(col, str) else col.cast("array<float>"))


def with_top_class(df: DataFrame, probs: str = "probabilities") -> DataFrame:
    """class_id (first index of the maximum) and confidence of a probability column."""
    top = F.array_max(probs)
    return df.withColumn("class_id", (F.array_position(probs, top) - 1).cast("int")).withColumn("confidence", top)


def history_frame(spark, net: Network) -> DataFrame:
    return spark.createDataFrame(
        [(h["epoch"], float(h["loss"]), float(h["accuracy"])) for h in net.history],
        "epoch int, loss double, accuracy double",
    )


def save_network(spark, net: Network, path: str) -> None:
    """Weights as a one-row Parquet table (spec, input shape, parameter blob)."""
    spark.createDataFrame(
        [(repr(net.spec), list(net.input_shape), nn.to_bytes(net.params))],
        "spec string, input_shape array<int>, params binary",
    ).write.mode("overwrite").parquet(path)


def load_network(spark, path: str) -> Network:
    """A network that ``save_network`` wrote."""
    row = spark.read.parquet(path).first()
    return Network(ast.literal_eval(row.spec), tuple(row.input_shape), nn.from_bytes(row.params))


# Quantisation of a trained network (weights symmetric per tensor, activations affine).


def quantize_weights(params, bits: int):
    qmax = 2 ** (bits - 1) - 1
    out = []
    for p in params:
        scale = float(np.abs(p).max()) / qmax if np.abs(p).max() > 0 else 1.0
        out.append((np.clip(np.round(p / scale), -qmax - 1, qmax) * scale).astype(np.float32))
    return out


def activation_hook_factory(ranges: dict[int, tuple[float, float]], bits: int):
    """Fake-quantise each layer's output to ``bits`` with the calibrated (min, max) ranges."""
    qmin, qmax = -(2 ** (bits - 1)), 2 ** (bits - 1) - 1

    def factory():
        def hook(i, a):
            if i not in ranges:
                return a
            lo, hi = min(ranges[i][0], 0.0), max(ranges[i][1], 0.0)
            scale = (hi - lo) / (qmax - qmin) if hi > lo else 1.0
            zero = np.clip(np.round(qmin - lo / scale), qmin, qmax)
            q = np.clip(np.round(a / scale) + zero, qmin, qmax)
            return ((q - zero) * scale).astype(np.float32)

        return hook

    return factory


def _range_fn(spec, shape, blob):
    def run(batches):
        params = nn.from_bytes(blob)
        lo, hi = {}, {}

        def hook(i, a):
            lo[i] = min(lo.get(i, np.inf), float(a.min()))
            hi[i] = max(hi.get(i, -np.inf), float(a.max()))
            return a

        for pdf in batches:
            if len(pdf):
                x = np.stack(pdf["x"].to_numpy()).astype(np.float32).reshape((len(pdf),) + tuple(shape))
                nn.forward(spec, params, x, act_hook=hook)
        yield pd.DataFrame({"layer": list(lo), "lo": [lo[i] for i in lo], "hi": [hi[i] for i in lo]})

    return run


def activation_ranges(net: Network, data: DataFrame, x: Column) -> dict[int, tuple[float, float]]:
    """Per layer output, (min, max) over ``data`` (a distributed min / max)."""
    rows = data.select(x.cast("array<float>").alias("x"))
    out = rows.mapInPandas(_range_fn(net.spec, net.input_shape, nn.to_bytes(net.params)), "layer int, lo double, hi double")
    agg = out.groupBy("layer").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).collect()
    return {r["layer"]: (r["lo"], r["hi"]) for r in agg}
