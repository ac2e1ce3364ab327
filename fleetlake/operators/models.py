"""Alarm classifiers with MLlib: imputation and scaling fitted on training rows only, logistic
regression and gradient-boosted trees, parameter export for devices, and scoring.

Training is distributed by MLlib (tree aggregation of gradients and split statistics); only
model parameters reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.schemas import READING_COLUMNS

_IMPUTED = [f"{c}__in" for c in READING_COLUMNS]


def _front(cols: list[str]) -> list:
    return [
        Imputer(inputCols=cols, outputCols=_IMPUTED, strategy="mean"),
        VectorAssembler(inputCols=_IMPUTED, outputCol="raw_features", handleInvalid="keep"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
    ]


def alarm_pipeline(kind: str, seed: int = 42) -> Pipeline:
    """Imputer (means), assembler and scaler, then 'lr' (logistic) or 'gbt' (boosted trees)."""
    if kind == "lr":
        # The scaler already gives every feature unit deviation, so the regression's own
        # standardization would change nothing but cost a pass over the data.
        head = LogisticRegression(
            featuresCol="features", labelCol="label", maxIter=200, regParam=1e-4, standardization=False
        )
    elif kind == "gbt":
        head = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.3, seed=seed)
    else:
        raise ValueError(kind)
    return Pipeline(stages=_front(READING_COLUMNS) + [head])


def fit_alarm_model(train: DataFrame, kind: str, seed: int = 42) -> PipelineModel:
    """Fit on training rows; NaN readings count as missing (Imputer treats null and NaN alike).

    The training rows are cached for the fit: the imputer, the scaler and every optimiser pass
    read them, and would otherwise recompute them from the landed table each time.
    """
    data = train.withColumn("label", F.col("alarm").cast("double")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return alarm_pipeline(kind, seed).fit(data)
    finally:
        data.unpersist()


def score_alarm(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probability of alarm and prediction = probability >= 0.5 for each row."""
    out = model.transform(rows)
    p = vector_to_array("probability").getItem(1)
    return out.select(*keep, p.alias("probability"), F.when(p >= 0.5, 1).otherwise(0).alias("prediction"))


def linear_export(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Ordered (pos, feature, mean, std, weight, bias) of a fitted logistic pipeline, as a
    device needs them."""
    scaler = model.stages[2]
    lr = model.stages[3]
    mean, std, w = scaler.mean.toArray(), scaler.std.toArray(), lr.coefficients.toArray()
    rows = [
        (i, c, float(mean[i]), float(std[i]), float(w[i]), float(lr.intercept))
        for i, c in enumerate(READING_COLUMNS)
    ]
    return spark.createDataFrame(rows, "pos int, feature string, mean double, std double, weight double, bias double")


def device_rescore(rows: DataFrame, params: list[tuple]) -> DataFrame:
    """Rescore rows from exported parameters in single precision, as a device does."""
    z = F.lit(0.0).cast("float")
    bias = 0.0
    for pos, feature, mean, std, weight, b in params:
        scale = std if std else 1.0
        term = (F.col(feature).cast("float") - F.lit(mean).cast("float")) / F.lit(scale).cast("float")
        z = z + term * F.lit(weight).cast("float")
        bias = b
    z = z + F.lit(bias).cast("float")
    p = (F.lit(1.0).cast("float") / (F.lit(1.0).cast("float") + F.exp(-z).cast("float"))).cast("float")
    return rows.withColumn("device_probability", p).withColumn(
        "device_prediction", F.when(F.col("device_probability") >= 0.5, 1).otherwise(0)
    )
