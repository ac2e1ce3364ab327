"""Alarm jobs over the labelled sensor table and live telemetry: preparation, training,
export, scoring, the model-driven decision loop and the device state table."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import metrics as mt
from fleetlake.operators import models as md
from fleetlake.operators import readings as rd
from fleetlake.operators import telemetry as tm
from fleetlake.plans.telemetry import device_alarm_summary, valid_readings
from fleetlake.session import run_dir
from fleetlake.sources.files import content_key
from fleetlake.sources.schemas import READING_COLUMNS
from fleetlake.sources.tables import read_distinct, read_table


def distinct_readings(spark: SparkSession, base: str, check: bool = False) -> DataFrame:
    return read_distinct(spark, base, "sensor_readings", check=check)


def labelled_split(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Distinct labelled readings (missing values kept) with their train / test split."""
    rows = distinct_readings(spark, base).where(F.col("alarm").isNotNull())
    return rd.split_rows(rows, "reading_id", seed)


def run_profile_columns(spark: SparkSession, base: str) -> DataFrame:
    """Type, row count and missing count (null, or NaN in doubles) of every sensor table column, after checking the file's types."""
    return rd.profile_columns(read_table(spark, base, "sensor_readings", check=True))


def run_handle_missing(spark: SparkSession, base: str) -> DataFrame:
    """Distinct labelled readings with missing or NaN readings replaced by their column means."""
    return rd.handle_missing(distinct_readings(spark, base))


def run_fit_scaler(spark: SparkSession, base: str) -> DataFrame:
    """Count, mean and population deviation of each reading column over distinct readings."""
    return rd.fit_scaler(distinct_readings(spark, base))


def run_standardize(spark: SparkSession, base: str) -> DataFrame:
    """Each reading column scaled to zero mean and unit population deviation (a zero deviation counts as 1)."""
    rows = distinct_readings(spark, base)
    return rd.standardize(rows, rd.scaler_params(rd.fit_scaler(rows)))


def run_split_rows(spark: SparkSession, base: str, seed: int = 42) -> DataFrame:
    """Seeded 80/20 train/test split of labelled readings by a hash of the reading id."""
    return labelled_split(spark, base, seed).select("reading_id", "split")


def run_score_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Device-style logistic score of temperature and humidity with fixed weights on standardized values."""
    rows = distinct_readings(spark, base)
    return rd.score_logistic(rows, rd.scaler_params(rd.fit_scaler(rows)))


_MODELS: dict[tuple, PipelineModel] = {}


def alarm_model(spark: SparkSession, base: str, kind: str) -> PipelineModel:
    """The fitted alarm pipeline of ``kind`` for the tables in ``base``, saved under the job's
    output folder and loaded from there (fitted once per process)."""
    key = (kind, content_key(spark, f"{base}/sensor_readings.parquet"))
    if key not in _MODELS:
        data = labelled_split(spark, base).where("split = 'train'")
        model = md.fit_alarm_model(data, kind)
        path = run_dir(spark, f"alarm_models/{kind}")
        model.write().overwrite().save(path)
        _MODELS[key] = PipelineModel.load(path)
    return _MODELS[key]


def test_scores(spark: SparkSession, base: str, kind: str) -> DataFrame:
    test = labelled_split(spark, base).where("split = 'test'")
    return md.score_alarm(alarm_model(spark, base, kind), test, ["reading_id", "alarm"])


def _report(scores: DataFrame, name: str) -> DataFrame:
    pairs = scores.select(
        F.lit(name).alias("run_id"), F.col("alarm").alias("label"), "prediction",
        (F.col("alarm") == F.col("prediction")).alias("correct"),
    ).withColumnRenamed("prediction", "predicted")
    return mt.binary_metrics(pairs)


def _train_and_report(spark: SparkSession, base: str, kind: str) -> DataFrame:
    scores = test_scores(spark, base, kind)
    out = run_dir(spark, f"train_{kind}")
    scores.write.mode("overwrite").parquet(out + "/test_scores")
    scores = spark.read.parquet(out + "/test_scores")
    _report(scores, kind).write.mode("overwrite").parquet(out + "/test_metrics")
    return scores.select("reading_id", "probability", "prediction")


def run_train_logistic(spark: SparkSession, base: str) -> DataFrame:
    """Fit scaler + logistic regression on training rows, save it, report test metrics."""
    return _train_and_report(spark, base, "lr")


def run_train_boosted(spark: SparkSession, base: str) -> DataFrame:
    """Fit scaler + gradient-boosted trees on the same split, save it, report test metrics."""
    return _train_and_report(spark, base, "gbt")


def run_audit_linear_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the logistic pipeline for a device and count rows whose device-style class differs."""
    model = alarm_model(spark, base, "lr")
    params = md.linear_export(spark, model)
    rows = rd.handle_missing(distinct_readings(spark, base))
    local = [tuple(r) for r in params.orderBy("pos").collect()]
    both = md.device_rescore(md.score_alarm(model, rows, ["reading_id"] + READING_COLUMNS), local)
    report = both.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("prediction") != F.col("device_prediction")).alias("differing"),
        F.max(F.abs(F.col("probability") - F.col("device_probability"))).alias("max_probability_gap"),
    )
    out = run_dir(spark, "audit_linear_export")
    report.write.mode("overwrite").parquet(out + "/report")
    params.write.mode("overwrite").parquet(out + "/parameters")
    return spark.read.parquet(out + "/parameters")


def run_alarm_training_job(spark: SparkSession, base: str) -> DataFrame:
    """Load, clean, split, fit both models, evaluate on held-out rows, log and save."""
    read_table(spark, base, "sensor_readings", check=True)
    out = run_dir(spark, "alarm_training_job")
    results = []
    for kind in ("lr", "gbt"):
        start = time.time()
        scores = test_scores(spark, base, kind)
        metrics = _report(scores, kind).withColumnRenamed("run_id", "model").withColumnRenamed("n", "test_rows")
        metrics.write.mode("overwrite").parquet(f"{out}/metrics/{kind}")
        results.append(spark.read.parquet(f"{out}/metrics/{kind}"))
        log = spark.read.parquet(f"{out}/metrics/{kind}").select(
            F.lit(f"alarm-{kind}").alias("run_id"), "model", F.lit("alarm").alias("task"), "accuracy",
            F.lit(time.time() - start).alias("fit_seconds"),
            F.lit(dt.datetime.now(dt.timezone.utc)).alias("logged_at"),
        )
        log.write.mode("append").parquet(f"{out}/run_log")
    return results[0].unionByName(results[1])


def reading_features(readings: DataFrame) -> DataFrame:
    """Valid readings with device and time as the 12 reading columns a device fills: its live
    temperature and humidity, the other slots at their defaults. A row-wise projection, so it
    works unchanged on a table or a stream."""
    rows = readings.where(F.col("device_id").isNotNull() & F.col("event_time").isNotNull())
    slots = [F.col("temperature").cast("double"), F.col("humidity").cast("double")] + [
        F.lit(float(v)) for v in tm.FEATURE_DEFAULTS[2:]
    ]
    return rows.select(
        "message_id", "device_id", "seq", "event_time",
        *[slot.alias(c) for slot, c in zip(slots, READING_COLUMNS)],
    )


def live_features(spark: SparkSession, base: str) -> DataFrame:
    """Valid telemetry with device and time, as the 12 reading columns a device would fill."""
    return reading_features(valid_readings(spark, base))


def score_events(rows: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """Prediction events (device, model, class, probability, epoch seconds) of each model on
    feature rows; works on a table or a stream."""
    parts = [
        md.score_alarm(model, rows, ["message_id", "device_id", "seq", "event_time"]).withColumn("model", F.lit(kind))
        for kind, model in models.items()
    ]
    events = parts[0]
    for p in parts[1:]:
        events = events.unionByName(p)
    return events.select(
        "message_id", "device_id", "model", "prediction", "probability",
        F.floor(F.unix_micros("event_time") / 1_000_000).cast("bigint").alias("timestamp"),
        "seq", "event_time",
    )


def prediction_events(spark: SparkSession, base: str, kinds=("lr", "gbt")) -> DataFrame:
    return score_events(live_features(spark, base), {kind: alarm_model(spark, base, kind) for kind in kinds})


def run_score_models(spark: SparkSession, base: str) -> DataFrame:
    """Prediction events of both saved alarm pipelines for live telemetry."""
    return prediction_events(spark, base).drop("seq", "event_time")


def run_model_alarm_loop(spark: SparkSession, base: str) -> DataFrame:
    """The decision loop with the logistic model in place of the fixed rule."""
    out = run_dir(spark, "model_alarm_loop")
    events = prediction_events(spark, base, kinds=("lr",))
    events.write.mode("overwrite").parquet(out + "/prediction_events")
    events = spark.read.parquet(out + "/prediction_events")
    commands = events.select(
        "message_id", "device_id", "seq", "event_time",
        F.when(F.col("prediction") == 1, "ON").otherwise("OFF").alias("command"),
    )
    device_alarm_summary(commands).write.mode("overwrite").parquet(out + "/device_state")
    return spark.read.parquet(out + "/device_state")


# Reference SQL (DuckDB) of the sensor-table queries; the tests run it beside the Spark jobs.
_TYPES = [("reading_id", "bigint"), ("device_id", "string"), ("ts", "timestamp")] + [
    (c, "double") for c in READING_COLUMNS
] + [("alarm", "int")]

PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS rows, "
    f"CAST(count(*) - count_if({c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) AS BIGINT) AS non_missing, "
    f"CAST(count_if({c} IS NULL{' OR isnan(' + c + ')' if t == 'double' else ''}) AS BIGINT) AS missing "
    "FROM sensor_readings"
    for c, t in _TYPES
)

DISTINCT_READINGS = "readings AS (SELECT DISTINCT ON (reading_id) * FROM sensor_readings ORDER BY reading_id)"

SCALER = DISTINCT_READINGS + ",\nscaler AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, CAST(count({c}) AS BIGINT) AS n, avg({c}) AS mean, stddev_pop({c}) AS std "
    f"FROM readings WHERE {c} IS NOT NULL AND NOT isnan({c})"
    for c in READING_COLUMNS
) + "\n)"

FIT_SCALER_SQL = f"WITH {SCALER} SELECT * FROM scaler"

HANDLE_MISSING_SQL = (
    f"WITH {DISTINCT_READINGS},\nkept AS (SELECT * FROM readings WHERE alarm IS NOT NULL),\nmeans AS (SELECT "
    + ", ".join(f"avg({c}) FILTER (WHERE {c} IS NOT NULL AND NOT isnan({c})) AS m_{c}" for c in READING_COLUMNS)
    + " FROM kept)\nSELECT reading_id, device_id, timezone('UTC', ts) AS ts, "
    + ", ".join(f"CASE WHEN {c} IS NULL OR isnan({c}) THEN m_{c} ELSE {c} END AS {c}" for c in READING_COLUMNS)
    + ", alarm FROM kept, means"
)


def _standardized(c: str) -> str:
    return (
        f"CASE WHEN r.{c} IS NULL OR isnan(r.{c}) THEN NULL ELSE (r.{c} - s_{c}.mean) / "
        f"(CASE WHEN s_{c}.std = 0 THEN 1.0 ELSE s_{c}.std END) END"
    )


STANDARDIZE_SQL = (
    f"WITH {SCALER}\nSELECT r.reading_id, "
    + ", ".join(f"{_standardized(c)} AS {c}" for c in READING_COLUMNS)
    + " FROM readings r, "
    + ", ".join(f"(SELECT * FROM scaler WHERE feature = '{c}') s_{c}" for c in READING_COLUMNS)
)

SPLIT_ROWS_SQL = f"""WITH {DISTINCT_READINGS}
SELECT reading_id,
  CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8)) AS BIGINT) % 100 >= 80
       THEN 'test' ELSE 'train' END AS split
FROM readings WHERE alarm IS NOT NULL"""

SCORE_LOGISTIC_SQL = f"""WITH {SCALER},
z AS (
  SELECT r.reading_id,
    1.2 * {_standardized('temperature')} - 0.8 * {_standardized('humidity')} - 0.5 AS z
  FROM readings r, (SELECT * FROM scaler WHERE feature = 'temperature') s_temperature,
       (SELECT * FROM scaler WHERE feature = 'humidity') s_humidity
  WHERE r.temperature IS NOT NULL AND NOT isnan(r.temperature) AND r.humidity IS NOT NULL AND NOT isnan(r.humidity)
)
SELECT reading_id, z, 1.0 / (1.0 + exp(-z)) AS probability,
  CASE WHEN 1.0 / (1.0 + exp(-z)) >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM z"""


def run_encode_prediction_messages(spark: SparkSession, base: str) -> DataFrame:
    """Prediction events of both alarm pipelines as JSON messages, one topic per device."""
    return tm.encode_prediction_messages(prediction_events(spark, base))
