"""Image networks: training, inference, the whole classification job and quantisation impact."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import nn
from fleetlake.operators import images as im
from fleetlake.operators import metrics as mt
from fleetlake.operators import networks as nw
from fleetlake.operators.readings import split_rows
from fleetlake.plans.images import checked
from fleetlake.session import run_dir
from fleetlake.sources.files import content_key
from fleetlake.sources.tables import read_table

EPOCHS = 5
BATCH = 64
# Adam step sizes; the convolutional network needs a larger one to converge in five epochs.
LEARNING_RATES = {"mlp": 0.001, "mlp_prepared": 0.001, "cnn": 0.005}


def prepared(spark: SparkSession, base: str, frames: DataFrame | None = None) -> DataFrame:
    """Every valid frame as the 28x28 model input scaled to [0, 1], with label and split.
    ``frames`` is the validated frame table when the caller already has it."""
    c = frames if frames is not None else checked(spark, base)
    rows = c.where(F.col("status") == "ok").select("image_id", im.model_input_col().alias("input"), "label")
    rows = rows.withColumn("x", F.transform("input", lambda v: (v + 128).cast("double") / 255.0))
    return split_rows(rows, "image_id")


def grey_frames(spark: SparkSession, base: str) -> DataFrame:
    """Labelled 28x28 grey frames, normalised, with their split."""
    c = im.grey_28(checked(spark, base)).where(F.col("label").isNotNull())
    return split_rows(c.select("image_id", im.unit_pixels().alias("values"), "label"), "image_id")


_NETS: dict = {}


def image_network(spark: SparkSession, base: str, kind: str = "mlp", frames: DataFrame | None = None) -> nw.Network:
    """Train (once per process) the image network of ``kind`` on labelled training frames."""
    key = (kind, content_key(spark, f"{base}/image_frames.parquet"))
    if key not in _NETS:
        if kind == "mlp_prepared":
            data = prepared(spark, base, frames).where((F.col("split") == "train") & F.col("label").isNotNull())
            spec, shape, x = nn.MLP_784, (784,), F.col("x")
        else:
            data = grey_frames(spark, base).where(F.col("split") == "train")
            spec, shape = (nn.MLP_784, (784,)) if kind == "mlp" else (nn.CNN_28, (28, 28, 1))
            x = F.col("values")
        lr = LEARNING_RATES.get(kind, 0.001)
        _NETS[key] = nw.train_network(data, x, F.col("label"), F.col("image_id"), spec, shape, EPOCHS, BATCH, lr)
    return _NETS[key]


def _train_job(spark: SparkSession, base: str, kind: str) -> DataFrame:
    net = image_network(spark, base, kind)
    out = run_dir(spark, f"train_image_{kind}")
    nw.save_network(spark, net, out + "/weights")
    nw.history_frame(spark, net).write.mode("overwrite").parquet(out + "/history")
    test = grey_frames(spark, base).where(F.col("split") == "test")
    scored = test.select("image_id", nw.probabilities_udf(net)("values").alias("probabilities"))
    return nw.with_top_class(scored).select("image_id", "class_id", "probabilities")


def run_train_image_mlp(spark: SparkSession, base: str) -> DataFrame:
    """784-256-128-10 dense classifier; saves weights and per-epoch loss and accuracy."""
    return _train_job(spark, base, "mlp")


def run_train_image_cnn(spark: SparkSession, base: str) -> DataFrame:
    """Small 2-D convolutional classifier; saves weights and per-epoch loss and accuracy."""
    return _train_job(spark, base, "cnn")


def run_predict_network(spark: SparkSession, base: str) -> DataFrame:
    """Forward pass of the saved image network over every valid frame's model input."""
    path = run_dir(spark, "predict_network") + "/weights"
    nw.save_network(spark, image_network(spark, base, "mlp_prepared"), path)
    net = nw.load_network(spark, path)
    rows = prepared(spark, base)
    return rows.select("image_id", nw.probabilities_udf(net)("x").alias("scores"))


def run_image_classification_job(spark: SparkSession, base: str) -> DataFrame:
    """Validate, prepare, classify, name and evaluate: quarantine, predictions and a confusion
    matrix of labelled test frames are written; predictions are returned. The validated frames
    feed the quarantine, the training and the scoring, so they are computed once for the job."""
    out = run_dir(spark, "image_classification_job")
    c = checked(spark, base).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        c.where("status <> 'ok'").select("image_id", "device_id", "status").write.mode("overwrite").parquet(
            out + "/quarantine"
        )
        net = image_network(spark, base, "mlp_prepared", c)
        rows = prepared(spark, base, c)
        scored = nw.with_top_class(rows.withColumn("probabilities", nw.probabilities_udf(net)("x")))
        names = read_table(spark, base, "class_names").where("task = 'image'").dropDuplicates(["class_id"])
        preds = scored.join(F.broadcast(names.select("class_id", "class_name")), "class_id", "left")
        preds.select("image_id", "class_id", "class_name", "confidence", "label", "split").write.mode(
            "overwrite"
        ).parquet(out + "/predictions")
    finally:
        c.unpersist()
    stored = spark.read.parquet(out + "/predictions")
    pairs = stored.where((F.col("split") == "test") & F.col("label").isNotNull()).select(
        F.lit("image_mlp").alias("run_id"), "label", F.col("class_id").alias("predicted")
    )
    mt.confusion_matrix(pairs).write.mode("overwrite").parquet(out + "/confusion_matrix")
    return stored.select("image_id", "class_id", "class_name", "confidence")


def run_quantization_impact(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy and weight size of the image network at float32, int16 and int8."""
    net = image_network(spark, base, "mlp_prepared")
    rows = prepared(spark, base)
    train = rows.where((F.col("split") == "train") & F.col("label").isNotNull())
    test = rows.where((F.col("split") == "test") & F.col("label").isNotNull())
    ranges = nw.activation_ranges(net, train, F.col("x"))
    results = []
    for name, bits in (("float32", 32), ("int16", 16), ("int8", 8)):
        if bits == 32:
            variant, hook = net, None
        else:
            variant = nw.Network(net.spec, net.input_shape, nw.quantize_weights(net.params, bits))
            hook = nw.activation_hook_factory(ranges, bits)
        scored = nw.with_top_class(test.withColumn("p", nw.probabilities_udf(variant, act_hook_factory=hook)("x")), "p")
        acc = scored.agg(F.avg((F.col("class_id") == F.col("label")).cast("double"))).first()[0]
        results.append((name, float(acc) if acc is not None else None, net.n_params * bits / 8 / 1024))
    base_acc = results[0][1]
    rows_out = [
        (name, acc, None if acc is None or base_acc is None else base_acc - acc, size) for name, acc, size in results
    ]
    return spark.createDataFrame(rows_out, "precision string, accuracy double, drop double, size_kb double")
