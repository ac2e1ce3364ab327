"""Logged model scores: top class, class names, pairing with truth and device commands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.common import copies_once


def top_class_cols(scores):
    """(class_id, confidence, confidence_pct) of a score vector.

    NaN (and null) entries are ignored; the first position of the maximum wins ties; the percent
    is floor(confidence * 100) computed in single precision, as a device does.
    """
    finite = F.filter(scores, lambda x: x.isNotNull() & ~F.isnan(x))
    top = F.array_max(finite)
    class_id = F.when(top.isNotNull(), (F.array_position(scores, top) - 1).cast("int"))
    pct = F.floor(top.cast("float") * F.lit(100.0).cast("float")).cast("int")
    return class_id, top.cast("double"), pct


def top_class(predictions: DataFrame) -> DataFrame:
    """One row per distinct prediction_id with its predicted class and confidence."""
    class_id, conf, pct = top_class_cols(F.col("scores"))
    return copies_once(predictions).select(
        "prediction_id", "run_id", "task",
        class_id.alias("class_id"), conf.alias("confidence"), pct.alias("confidence_pct"),
    )


def scored(predictions: DataFrame) -> DataFrame:
    """Distinct predictions with their top class columns added (all original columns kept)."""
    class_id, conf, pct = top_class_cols(F.col("scores"))
    return copies_once(predictions).select(
        "*", class_id.alias("class_id"), conf.alias("confidence"), pct.alias("confidence_pct")
    )


def attach_class_names(top: DataFrame, class_names: DataFrame) -> DataFrame:
    """Class name of each predicted (task, class_id); null when there is none."""
    names = class_names.dropDuplicates(["task", "class_id"])
    return top.join(names, ["task", "class_id"], "left").select("prediction_id", "task", "class_id", "class_name")


def compare_with_truth(predictions: DataFrame) -> DataFrame:
    """Labelled predictions with a top class: predicted class and whether it is right."""
    return (
        scored(predictions)
        .where(F.col("label").isNotNull() & F.col("class_id").isNotNull())
        .select(
            "prediction_id", "run_id", "task", "device_id", "sample_id", "label",
            F.col("class_id").alias("predicted"),
            (F.col("class_id") == F.col("label")).alias("correct"),
            "confidence",
        )
    )


def prediction_commands(predictions: DataFrame, class_names: DataFrame, min_conf: float = 0.0) -> DataFrame:
    """Device commands from predictions: alarm 1 / keyword 'enable' give ON, alarm 0 / keyword
    'disable' give OFF; other classes, low confidence and missing top classes give none."""
    names = class_names.dropDuplicates(["task", "class_id"])
    s = scored(predictions).where(F.col("class_id").isNotNull() & (F.col("confidence") >= F.lit(float(min_conf))))
    s = s.join(names, ["task", "class_id"], "left")
    command = (
        F.when((F.col("task") == "alarm") & (F.col("class_id") == 1), "ON")
        .when((F.col("task") == "alarm") & (F.col("class_id") == 0), "OFF")
        .when((F.col("task") == "keyword") & (F.col("class_name") == "enable"), "ON")
        .when((F.col("task") == "keyword") & (F.col("class_name") == "disable"), "OFF")
    )
    return s.select("prediction_id", "device_id", "ts", command.alias("command")).where(F.col("command").isNotNull())
