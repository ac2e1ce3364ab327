"""Keyword models: train the 1-D convolutional classifier on MFCC windows of the corpus, adapt a
pretrained one to the recorded clips, search feature and model settings under device limits, and
spot keywords in audio streams with the trained model.

Features are computed in Arrow batches of windows; training is data-parallel model averaging
(``operators.networks``); scoring is batched inference with the weights sent once per worker.
"""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import dsp, nn
from fleetlake.operators import corpus as cp
from fleetlake.operators import frames as fr
from fleetlake.operators import metrics as mt
from fleetlake.operators import networks as nw
from fleetlake.operators import spotting as sp
from fleetlake.plans.keywords import labelled
from fleetlake.session import run_dir
from fleetlake.sources.files import content_key
from fleetlake.sources.tables import read_table

EPOCHS = 100
LEARNING_RATE = 0.005
BATCH = 32
FINE_TUNE_EPOCHS = 30
FINE_TUNE_LEARNING_RATE = 0.0005
# Epochs per candidate in the settings search (a screening run, shorter than a full training).
SEARCH_EPOCHS = 30
# Device clock used to turn multiply-accumulates into an estimated latency: 240 MHz, one a cycle.
DEVICE_MACS_PER_MS = 240_000


def keyword_spec(filters: tuple[int, int] = (8, 16), dense: int = 64, classes: int = 4) -> list:
    """Conv1D ``filters[0]`` then ``filters[1]`` (kernel 3, ReLU, pool 2), dense, dropout 0.25
    after each block, softmax over ``classes``."""
    return [
        ("conv1d", filters[0], 3), ("relu",), ("pool1d", 2), ("dropout", 0.25),
        ("conv1d", filters[1], 3), ("relu",), ("pool1d", 2), ("dropout", 0.25),
        ("flatten",), ("dense", dense), ("relu",), ("dropout", 0.25), ("dense", classes),
    ]


def keyword_windows(spark: SparkSession, base: str, kind: str = "mfcc", hop_ms: int = 500) -> DataFrame:
    """Feature windows (1 s, hop ``hop_ms``) of the ok clips, with class, split and source."""
    c = labelled(spark, base)
    ok = cp.validate_clips(c).where("ok").select("clip_id", "samples", "sample_rate", "class_id", "split", "source")
    keep = ("class_id", "split", "source")
    return cp.audio_features(cp.window_clips(ok, 1000, hop_ms, keep), kind, keep)


def feature_scaler(train: DataFrame) -> tuple[float, float]:
    """Mean and population deviation of every feature value of the training windows."""
    flat = F.flatten("features")
    r = train.select(
        F.aggregate(flat, F.lit(0.0), lambda a, v: a + v).alias("s"),
        F.aggregate(flat, F.lit(0.0), lambda a, v: a + v * v).alias("q"),
        F.size(flat).alias("n"),
    ).agg(F.sum("s").alias("s"), F.sum("q").alias("q"), F.sum("n").alias("n")).first()
    if not r["n"]:
        return 0.0, 1.0
    mean = r["s"] / r["n"]
    var = max(r["q"] / r["n"] - mean * mean, 0.0)
    return float(mean), float(math.sqrt(var)) or 1.0


def scaled(windows: DataFrame, mean: float, std: float) -> DataFrame:
    return windows.withColumn("x", F.transform(F.flatten("features"), lambda v: (v - F.lit(mean)) / F.lit(std)))


class KeywordModel:
    def __init__(self, net: nw.Network, mean: float, std: float):
        self.net, self.mean, self.std = net, mean, std


_MODELS: dict = {}


def train_keyword(
    windows: DataFrame, spec: list, n_coeffs: int, epochs: int, lr: float,
    init: KeywordModel | None = None,
) -> KeywordModel:
    """Train ``spec`` on the training windows (features scaled by their own mean and deviation)."""
    train = windows.where(F.col("split") == "train")
    mean, std = (init.mean, init.std) if init is not None else feature_scaler(train)
    shape = (dsp.n_frames(16000), n_coeffs)
    net = nw.train_network(
        scaled(train, mean, std), F.col("x"), F.col("class_id"), F.concat_ws(":", "clip_id", "window_index"),
        spec, shape, epochs, BATCH, lr, init=init.net if init is not None else None,
    )
    return KeywordModel(net, mean, std)


def keyword_model(spark: SparkSession, base: str) -> KeywordModel:
    """The keyword classifier trained on the whole corpus (once per process and folder)."""
    key = content_key(spark, f"{base}/audio_clips.parquet")
    if key not in _MODELS:
        _MODELS[key] = train_keyword(keyword_windows(spark, base), keyword_spec(), dsp.N_COEFFS, EPOCHS, LEARNING_RATE)
    return _MODELS[key]


def score_windows(windows: DataFrame, model: KeywordModel) -> DataFrame:
    s = scaled(windows, model.mean, model.std)
    return nw.with_top_class(s.withColumn("probabilities", nw.probabilities_udf(model.net)("x")))


def save_keyword_model(spark: SparkSession, model: KeywordModel, path: str) -> None:
    nw.save_network(spark, model.net, path + "/weights")
    nw.history_frame(spark, model.net).write.mode("overwrite").parquet(path + "/history")
    spark.createDataFrame([(model.mean, model.std)], "mean double, std double").write.mode("overwrite").parquet(
        path + "/scaler"
    )


def load_keyword_model(spark: SparkSession, path: str) -> KeywordModel:
    """A model that ``save_keyword_model`` wrote, in whatever process."""
    scaler = spark.read.parquet(path + "/scaler").first()
    return KeywordModel(nw.load_network(spark, path + "/weights"), scaler["mean"], scaler["std"])


def run_train_keyword_model(spark: SparkSession, base: str) -> DataFrame:
    """Train the keyword CNN; save weights, scaler and history; write the test confusion matrix.

    Returns one row per test window: predicted class and the four class probabilities.
    """
    out = run_dir(spark, "train_keyword_model")
    model = keyword_model(spark, base)
    save_keyword_model(spark, model, out)
    test = keyword_windows(spark, base).where(F.col("split") == "test").withColumnRenamed("class_id", "true_class")
    score_windows(test, model).select(
        "clip_id", "window_index", "class_id", "probabilities", "true_class"
    ).write.mode("overwrite").parquet(out + "/test_scores")
    stored = spark.read.parquet(out + "/test_scores")
    pairs = stored.select(
        F.lit("keyword_cnn1d").alias("run_id"), F.col("true_class").alias("label"), F.col("class_id").alias("predicted")
    )
    mt.confusion_matrix(pairs).write.mode("overwrite").parquet(out + "/confusion_matrix")
    return stored.select("clip_id", "window_index", "class_id", "probabilities")


def _labelled_test_accuracy(windows: DataFrame, model: KeywordModel) -> tuple[int, float | None]:
    s = score_windows(windows, model).select(
        F.col("class_id").alias("predicted"), F.col("true_class")
    )
    r = s.agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("predicted") == F.col("true_class")).cast("double")).alias("a")).first()
    return int(r["n"]), (float(r["a"]) if r["a"] is not None else None)


def run_fine_tune(spark: SparkSession, base: str) -> DataFrame:
    """Adapt a model pretrained on the downloaded clips to the recorded clips.

    The base model is trained on downloaded training windows; fine-tuning continues from its
    weights on recorded training windows with a smaller step. Both are scored on the recorded
    test windows (all test windows when no recorded clip is held out).
    """
    out = run_dir(spark, "fine_tune")
    windows = keyword_windows(spark, base).persist()
    try:
        downloaded = windows.where(F.col("source") == "downloaded")
        recorded = windows.where(F.col("source") == "recorded")
        pre = train_keyword(downloaded, keyword_spec(), dsp.N_COEFFS, EPOCHS, LEARNING_RATE)
        tuned = train_keyword(recorded, keyword_spec(), dsp.N_COEFFS, FINE_TUNE_EPOCHS, FINE_TUNE_LEARNING_RATE, init=pre)
        save_keyword_model(spark, tuned, out + "/fine_tuned")
        test = recorded.where(F.col("split") == "test")
        if test.limit(1).count() == 0:
            test = windows.where(F.col("split") == "test")
        test = test.withColumnRenamed("class_id", "true_class")
        rows = []
        for name, model, epochs, lr in (
            ("pretrained", pre, EPOCHS, LEARNING_RATE),
            ("fine_tuned", tuned, FINE_TUNE_EPOCHS, FINE_TUNE_LEARNING_RATE),
        ):
            n, acc = _labelled_test_accuracy(test, model)
            rows.append((name, epochs, lr, n, acc))
    finally:
        windows.unpersist()
    return spark.createDataFrame(
        rows, "model string, epochs int, learning_rate double, test_windows bigint, accuracy double"
    )


# Candidate settings of the search: feature kind and width, convolution filters, dense units.
SEARCH_GRID = [
    {"features": "mfcc", "width": 13, "filters": (8, 16), "dense": 64},
    {"features": "mfcc", "width": 13, "filters": (4, 8), "dense": 32},
    {"features": "mfe", "width": 32, "filters": (8, 16), "dense": 64},
    {"features": "mfe", "width": 32, "filters": (4, 8), "dense": 32},
]


def model_costs(spec: list, shape: tuple, params, bytes_per_value: int = 1) -> tuple[float, float, float]:
    """Size (KB), working memory (KB: the two largest adjacent activations) and estimated
    latency (ms) of a network at ``bytes_per_value`` per weight and activation."""
    sizes = [int(math.prod(shape))]
    macs = 0
    cur = tuple(shape)
    for layer in spec:
        kind = layer[0]
        if kind == "conv1d":
            t, c = cur
            cur = (t - layer[2] + 1, layer[1])
            macs += cur[0] * cur[1] * layer[2] * c
        elif kind == "pool1d":
            cur = (cur[0] // layer[1], cur[1])
        elif kind == "flatten":
            cur = (int(math.prod(cur)),)
        elif kind == "dense":
            macs += cur[0] * layer[1]
            cur = (layer[1],)
        sizes.append(int(math.prod(cur)))
    ram = max(a + b for a, b in zip(sizes, sizes[1:])) * bytes_per_value / 1024
    size = nn.n_params(params) * bytes_per_value / 1024
    return size, ram, macs / DEVICE_MACS_PER_MS


def run_search_configs(spark: SparkSession, base: str) -> DataFrame:
    """Train each candidate of ``SEARCH_GRID``, log it, and list the device classes it fits.

    Each run's settings, int8 size, working memory, estimated latency and test accuracy are
    appended to the run log; a candidate fits a device class when it meets all four limits.
    """
    out = run_dir(spark, "search_configs")
    budgets = read_table(spark, base, "device_budgets").dropDuplicates(["device_class"])
    runs = []
    feature_cache: dict[str, DataFrame] = {}
    try:
        for i, cfg in enumerate(SEARCH_GRID):
            if cfg["features"] not in feature_cache:
                feature_cache[cfg["features"]] = keyword_windows(spark, base, cfg["features"]).persist()
            windows = feature_cache[cfg["features"]]
            spec = keyword_spec(cfg["filters"], cfg["dense"])
            model = train_keyword(windows, spec, cfg["width"], SEARCH_EPOCHS, LEARNING_RATE)
            test = windows.where(F.col("split") == "test").withColumnRenamed("class_id", "true_class")
            n, acc = _labelled_test_accuracy(test, model)
            size, ram, latency = model_costs(spec, (dsp.n_frames(16000), cfg["width"]), model.net.params)
            config = json.dumps({"features": cfg["features"], "filters": list(cfg["filters"]), "dense": cfg["dense"],
                                 "epochs": SEARCH_EPOCHS, "learning_rate": LEARNING_RATE})
            runs.append((f"search-{i:02d}", config, model.net.n_params, size, ram, latency, n, acc))
    finally:
        for w in feature_cache.values():
            w.unpersist()
    logged = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    log = spark.createDataFrame(
        runs,
        "run_id string, config string, n_params bigint, size_kb double, ram_kb double, latency_ms double, "
        "test_windows bigint, accuracy double",
    ).withColumn("logged_at", F.lit(logged).cast("timestamp"))
    log.write.mode("append").parquet(out + "/run_log")
    fits = log.join(
        F.broadcast(budgets),
        (F.col("size_kb") <= F.col("max_size_kb"))
        & (F.col("ram_kb") <= F.col("max_ram_kb"))
        & (F.col("latency_ms") <= F.col("max_latency_ms"))
        & (F.coalesce(F.col("accuracy"), F.lit(0.0)) >= F.col("min_accuracy")),
        "left",
    ).groupBy("run_id").agg(F.sort_array(F.collect_list("device_class")).alias("fits"))
    return log.join(fits, "run_id").select(
        "run_id", "config", "n_params", "size_kb", "ram_kb", "latency_ms", "test_windows", "accuracy", "fits"
    )


def stream_keywords(spark: SparkSession, base: str, model: KeywordModel) -> DataFrame:
    """Classification of the latest second at every slice of every stream, whatever its sample rate."""
    names = read_table(spark, base, "class_names").where("task = 'keyword'").dropDuplicates(["class_id"])
    windows = sp.stream_windows(read_table(spark, base, "audio_frames"))
    return sp.classify_windows(windows, model.net, model.mean, model.std, names)


def run_spot_keywords(spark: SparkSession, base: str) -> DataFrame:
    """Keyword, class and confidence of each stream's latest one-second window, at every slice."""
    return stream_keywords(spark, base, keyword_model(spark, base))


def run_keyword_spotting_job(spark: SparkSession, base: str, report_every: int = sp.SLICES_PER_WINDOW) -> DataFrame:
    """Frames to keywords per stream: slices, windows, features, classifier and the device's
    decimation (every ``report_every``-th slice after the warm-up). Writes every result and the
    reported ones; returns the reported ones."""
    out = run_dir(spark, "keyword_spotting_job")
    results = stream_keywords(spark, base, keyword_model(spark, base))
    results.write.mode("overwrite").parquet(out + "/results")
    stored = spark.read.parquet(out + "/results")
    reported = stored.join(fr.decimate_results(stored, report_every), ["stream_id", "slice_no"], "left_semi")
    reported.write.mode("overwrite").parquet(out + "/reported")
    return spark.read.parquet(out + "/reported")
