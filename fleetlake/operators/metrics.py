"""Evaluation of model runs: confusion matrices, metrics, slices, monitoring and model choice.

Every metric is a grouped aggregate with a partial (map-side) phase, so a run or device with a
third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.common import copies_once, utc_day_start
from fleetlake.operators.predictions import top_class_cols


def _ratio(num, den):
    """num / den as a double, 0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Counts per (run, label, predicted) that occur, with the share of the label's rows."""
    counts = pairs.groupBy("run_id", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    per_label = Window.partitionBy("run_id", "label")
    return counts.withColumn("row_pct", 100.0 * F.col("n") / F.sum("n").over(per_label))


def binary_metrics(pairs: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 and false negatives per run; class 1 is positive."""
    pos_p, pos_l = F.col("predicted") == 1, F.col("label") == 1
    agg = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(pos_p & pos_l).alias("tp"),
        F.count_if(pos_p & ~pos_l).alias("fp"),
        F.count_if(~pos_p & pos_l).alias("fn"),
        F.count_if(~pos_p & ~pos_l).alias("tn"),
    )
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        "run_id",
        "n",
        _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall == 0, 0.0).otherwise(2 * precision * recall / (precision + recall)).alias("f1"),
        F.col("fn").alias("false_negatives"),
    )


def class_report(pairs: DataFrame) -> DataFrame:
    """Per run and class (as label or prediction): support, precision, recall, F1, accuracy."""
    sides = pairs.select(
        "run_id",
        F.explode(
            F.array(
                F.struct(F.col("label").alias("class_id"), F.lit(1).alias("is_label"), F.lit(0).alias("is_pred"),
                         F.col("correct").cast("int").alias("hit")),
                F.struct(F.col("predicted").alias("class_id"), F.lit(0).alias("is_label"), F.lit(1).alias("is_pred"),
                         F.lit(0).alias("hit")),
            )
        ).alias("s"),
    ).select("run_id", "s.*")
    per_class = sides.groupBy("run_id", "class_id").agg(
        F.sum("is_label").cast("bigint").alias("support"),
        F.sum("is_pred").cast("bigint").alias("predicted"),
        F.sum("hit").cast("bigint").alias("correct"),
    )
    run_acc = pairs.groupBy("run_id").agg(F.avg(F.col("correct").cast("double")).alias("accuracy"))
    precision = _ratio(F.col("correct"), F.col("predicted"))
    recall = _ratio(F.col("correct"), F.col("support"))
    return per_class.join(run_acc, "run_id").select(
        "run_id",
        F.col("class_id").cast("int").alias("class_id"),
        "support",
        precision.alias("precision"),
        recall.alias("recall"),
        F.when(precision + recall == 0, 0.0).otherwise(2 * precision * recall / (precision + recall)).alias("f1"),
        "accuracy",
    )


def cross_entropy(predictions: DataFrame, eps: float = 1e-7) -> DataFrame:
    """Mean -ln p(true class) per run (NaN as 0, p clipped at ``eps``), with accuracy."""
    class_id, _, _ = top_class_cols(F.col("scores"))
    rows = copies_once(predictions).where(
        F.col("label").isNotNull() & (F.col("label") >= 0) & (F.col("label") < F.size("scores"))
    )
    p = F.element_at("scores", F.col("label") + 1).cast("double")
    p = F.when(p.isNull() | F.isnan(p), 0.0).otherwise(p)
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(-F.ln(F.greatest(p, F.lit(eps)))).alias("loss"),
        F.avg(F.coalesce((class_id == F.col("label")).cast("double"), F.lit(0.0))).alias("accuracy"),
    )


def sliced_metrics(pairs: DataFrame, by: str = "device_id") -> DataFrame:
    """Accuracy and mean confidence per run and slice."""
    return pairs.groupBy("run_id", by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("correct").cast("double")).alias("accuracy"),
        F.avg("confidence").alias("mean_confidence"),
    )


def top_confusions(confusion: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most frequent wrong (label, predicted) pairs per run (ties: lower label, then
    lower predicted)."""
    w = Window.partitionBy("run_id").orderBy(F.desc("n"), "label", "predicted")
    return (
        confusion.where(F.col("label") != F.col("predicted"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_id", "rank", "label", "predicted", "n")
    )


def monitor_predictions(predictions: DataFrame) -> DataFrame:
    """Daily health per run: volume, invalid score share, mean confidence, labelled accuracy."""
    class_id, conf, _ = top_class_cols(F.col("scores"))
    total = F.aggregate(F.col("scores"), F.lit(0.0), lambda a, x: a + F.coalesce(x.cast("double"), F.lit(0.0)))
    invalid = F.exists(F.col("scores"), lambda x: F.isnan(x)) | (total == 0)
    rows = predictions.select(
        "run_id", F.col("label"), utc_day_start(F.col("ts")).alias("window_start"),
        invalid.alias("invalid"), class_id.alias("class_id"), conf.alias("confidence"),
    )
    labelled = F.col("label").isNotNull()
    agg = rows.groupBy("run_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("invalid").alias("_invalid"),
        F.avg(F.when(~F.col("invalid"), F.col("confidence"))).alias("mean_confidence"),
        F.count_if(labelled).alias("labelled"),
        F.count_if(labelled & F.coalesce(F.col("class_id") == F.col("label"), F.lit(False))).alias("_right"),
    )
    return agg.select(
        "run_id", "window_start", "n",
        (F.col("_invalid") / F.col("n")).alias("invalid_share"),
        "mean_confidence", "labelled",
        F.when(F.col("labelled") > 0, F.col("_right") / F.col("labelled")).alias("accuracy"),
    )


def log_runs(pairs: DataFrame, model_runs: DataFrame) -> DataFrame:
    """One row per logged run: labelled count and accuracy beside its configuration and costs."""
    acc = pairs.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_labelled"), F.avg(F.col("correct").cast("double")).alias("accuracy")
    )
    return model_runs.join(acc, "run_id", "left").select(
        "run_id", "model", "task", "precision",
        F.coalesce("n_labelled", F.lit(0)).cast("bigint").alias("n_labelled"),
        "accuracy", "size_kb", "ram_kb", "latency_ms", "config",
    )


def compare_models(run_log: DataFrame) -> DataFrame:
    """Runs of each task ranked by accuracy (dense rank, equal accuracies share a rank)."""
    w = Window.partitionBy("task").orderBy(F.desc("accuracy"))
    return run_log.where(F.col("accuracy").isNotNull()).select(
        "task", "run_id", "accuracy", "size_kb", "latency_ms", F.dense_rank().over(w).cast("int").alias("rank")
    )


TASKS = ["alarm", "image", "keyword"]


def accuracy_band(acc):
    """'good' above 0.85, 'acceptable' from 0.70 to 0.85, 'poor' below 0.70."""
    return F.when(acc > 0.85, "good").when(acc >= 0.70, "acceptable").when(acc.isNotNull(), "poor")


def select_deployable(run_log: DataFrame, budgets: DataFrame, tasks: list[str] = TASKS) -> DataFrame:
    """Per device class and task, the most accurate run within the class's limits (ties:
    smaller size, then smaller run_id); nulls where no run fits."""
    grid = budgets.withColumn("task", F.explode(F.array(*[F.lit(t) for t in tasks])))
    runs = run_log.where(F.col("accuracy").isNotNull())
    fits = (
        (F.col("size_kb") <= F.col("max_size_kb"))
        & F.col("ram_kb").isNotNull()
        & (F.col("ram_kb") <= F.col("max_ram_kb"))
        & (F.col("latency_ms") <= F.col("max_latency_ms"))
        & (F.col("accuracy") >= F.col("min_accuracy"))
    )
    joined = grid.join(runs.withColumnRenamed("task", "_task"), (F.col("task") == F.col("_task")) & fits, "left")
    w = Window.partitionBy("device_class", "task").orderBy(
        F.desc_nulls_last("accuracy"), F.asc_nulls_last("size_kb"), F.asc_nulls_last("run_id")
    )
    return (
        joined.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("device_class", "task", "run_id", "accuracy", accuracy_band(F.col("accuracy")).alias("band"))
    )
