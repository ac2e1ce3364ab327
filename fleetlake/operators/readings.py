"""The labelled sensor table: profiling, missing values, scaling, splitting and fixed-weight
logistic scoring.

Only summaries (a mean and a deviation per column) reach the driver; they come back as literals
folded into whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from fleetlake.functions.common import hash_bucket, real
from fleetlake.sources.schemas import READING_COLUMNS


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: Spark type name, row count, non-missing and missing (null, or NaN for
    floating columns) counts, from one aggregate pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        missing = F.col(f.name).isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(F.col(f.name))
        aggs.append(F.count_if(missing).alias(f"m_{f.name}"))
    one = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"m_{f.name}").alias("missing"),
                )
                for f in df.schema.fields
            ]
        )
    )
    return one.select(F.col("_rows").alias("rows"), stacked.alias("c")).select(
        "c.column_name", "c.data_type", "rows", (F.col("rows") - F.col("c.missing")).alias("non_missing"), "c.missing"
    )


def column_means(df: DataFrame, cols: list[str] = READING_COLUMNS) -> dict[str, float | None]:
    """Mean of each column over its real (non-null, non-NaN) values."""
    row = df.agg(*[F.avg(F.when(real(F.col(c)), F.col(c))).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def handle_missing(readings: DataFrame, means: dict[str, float | None] | None = None) -> DataFrame:
    """Drop rows without a label; replace null / NaN readings by the column mean of kept rows."""
    kept = readings.where(F.col("alarm").isNotNull())
    means = means if means is not None else column_means(kept)
    filled = {c: F.when(real(F.col(c)), F.col(c)).otherwise(F.lit(means[c]).cast("double")) for c in READING_COLUMNS}
    return kept.withColumns(filled)


def fit_scaler(df: DataFrame, cols: list[str] = READING_COLUMNS) -> DataFrame:
    """Per feature: count of real values, their mean and population standard deviation."""
    aggs = []
    for c in cols:
        v = F.when(real(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"n_{c}"), F.avg(v).alias(f"mean_{c}"), F.stddev_pop(v).alias(f"std_{c}")]
    one = df.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("feature"),
                    F.col(f"n_{c}").alias("n"),
                    F.col(f"mean_{c}").alias("mean"),
                    F.col(f"std_{c}").alias("std"),
                )
                for c in cols
            ]
        )
    )
    return one.select(stacked.alias("s")).select("s.*")


def scaler_params(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    """The (mean, std) of each feature, as driver-side parameters (one row per feature)."""
    return {r["feature"]: (r["mean"], r["std"]) for r in scaler.collect()}


def standardize_col(c, mean: float | None, std: float | None):
    """(x - mean) / std, with std 0 counted as 1; null and NaN give null."""
    scale = 1.0 if not std else float(std)
    return F.when(real(c), (c - F.lit(mean)) / F.lit(scale))


def standardize(df: DataFrame, params: dict[str, tuple[float, float]], cols: list[str] = READING_COLUMNS) -> DataFrame:
    return df.select("reading_id", *[standardize_col(F.col(c), *params[c]).alias(c) for c in cols])


def split_rows(df: DataFrame, key: str = "reading_id", seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """'train' or 'test' from a hash of (seed, key): independent of partitioning and order."""
    cut = int(round(100 * (1 - test_share)))
    return df.withColumn(
        "split", F.when(F.pmod(hash_bucket(seed, F.col(key)), F.lit(100)) >= cut, "test").otherwise("train")
    )


# Fixed parameters of the example device scorer: weights on standardized temperature and
# humidity, and the bias.
LOGISTIC_WEIGHTS = {"temperature": 1.2, "humidity": -0.8}
LOGISTIC_BIAS = -0.5


def score_logistic(
    df: DataFrame,
    params: dict[str, tuple[float, float]],
    weights: dict[str, float] = LOGISTIC_WEIGHTS,
    bias: float = LOGISTIC_BIAS,
    threshold: float = 0.5,
) -> DataFrame:
    """z = sum(w * standardized x) + b; p = 1 / (1 + e^-z); class 1 when p >= threshold."""
    rows = df.where(F.reduce(F.array(*[real(F.col(c)) for c in weights]), F.lit(True), lambda a, x: a & x))
    z = F.lit(float(bias))
    for c, w in weights.items():
        z = z + F.lit(float(w)) * standardize_col(F.col(c), *params[c])
    rows = rows.select("reading_id", z.alias("z"))
    p = 1.0 / (1.0 + F.exp(-F.col("z")))
    return rows.select(
        "reading_id", "z", p.alias("probability"), F.when(p >= threshold, 1).otherwise(0).alias("prediction")
    )
