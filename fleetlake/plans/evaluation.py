"""Jobs over logged predictions and the run log: top classes, metrics, monitoring, model choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import metrics as mt
from fleetlake.operators import predictions as pr
from fleetlake.session import output_dir
from fleetlake.sources.tables import read_table
from fleetlake.functions.common import copies_once


def _preds(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "predictions")


def pairs(spark: SparkSession, base: str) -> DataFrame:
    return pr.compare_with_truth(_preds(spark, base))


def run_top_class(spark: SparkSession, base: str) -> DataFrame:
    """Predicted class, confidence and whole-percent confidence of every logged score vector."""
    return pr.top_class(_preds(spark, base))


def run_attach_class_names(spark: SparkSession, base: str) -> DataFrame:
    """Each prediction's class index with its class name for the task."""
    return pr.attach_class_names(pr.top_class(_preds(spark, base)), read_table(spark, base, "class_names"))


def run_compare_with_truth(spark: SparkSession, base: str) -> DataFrame:
    """Labelled predictions paired with their true class, flagging the wrong ones."""
    return pairs(spark, base).select("prediction_id", "run_id", "sample_id", "label", "predicted", "correct")


def run_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Actual-by-predicted counts and row percentages per model run."""
    return mt.confusion_matrix(pairs(spark, base))


def run_binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and false negatives of each alarm model run."""
    return mt.binary_metrics(pairs(spark, base).where("task = 'alarm'"))


def run_class_report(spark: SparkSession, base: str) -> DataFrame:
    """Per-class precision, recall and F1 with overall accuracy, per model run."""
    return mt.class_report(pairs(spark, base))


def run_cross_entropy(spark: SparkSession, base: str) -> DataFrame:
    """Mean negative log probability of the true class, with accuracy, per model run."""
    return mt.cross_entropy(_preds(spark, base))


def run_sliced_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy and mean confidence of each model run per device."""
    return mt.sliced_metrics(pairs(spark, base), "device_id")


def run_top_confusions(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The k most frequent wrong (actual, predicted) pairs of each model run."""
    return mt.top_confusions(mt.confusion_matrix(pairs(spark, base)), k)


def run_monitor_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Daily volume, invalid-score share, confidence and labelled accuracy of each deployed model."""
    return mt.monitor_predictions(copies_once(_preds(spark, base)))


def run_log(spark: SparkSession, base: str) -> DataFrame:
    """The run log: each model run's labelled accuracy beside its configuration and costs."""
    return mt.log_runs(pairs(spark, base), read_table(spark, base, "model_runs"))


def run_log_runs(spark: SparkSession, base: str) -> DataFrame:
    """Reduce each run's labelled predictions to metrics and append them to the run log."""
    rows = run_log(spark, base)
    path = output_dir(spark, "run_log")
    rows.write.mode("append").parquet(path)
    return rows


def run_compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Model runs ranked by accuracy within each task, with size and latency."""
    return mt.compare_models(run_log(spark, base))


def run_select_deployable(spark: SparkSession, base: str) -> DataFrame:
    """The best model run per device class and task within the class's limits."""
    return mt.select_deployable(run_log(spark, base), read_table(spark, base, "device_budgets"))


def run_prediction_commands(spark: SparkSession, base: str, min_conf: float = 0.0) -> DataFrame:
    """Device commands from logged alarm and keyword predictions."""
    return pr.prediction_commands(_preds(spark, base), read_table(spark, base, "class_names"), min_conf)


# Reference SQL (DuckDB) of the evaluation queries over the landed ``predictions`` table; the
# tests run it beside the Spark jobs. ``SCORED`` is the shared first step: distinct predictions
# with their top class, ignoring NaN scores, the first position winning ties.
SCORED = """
dist AS (SELECT DISTINCT ON (prediction_id) * FROM predictions ORDER BY prediction_id),
topped AS (
  SELECT *, list_max(list_filter(scores, lambda x: x IS NOT NULL AND NOT isnan(x))) AS top FROM dist
),
scored AS (
  SELECT *,
    CAST(CASE WHEN top IS NOT NULL THEN list_position(scores, top) - 1 END AS INTEGER) AS class_id,
    CAST(top AS DOUBLE) AS confidence,
    CAST(floor(CAST(top AS FLOAT) * CAST(100 AS FLOAT)) AS INTEGER) AS confidence_pct
  FROM topped
),
cwt AS (
  SELECT prediction_id, run_id, task, device_id, sample_id, label, class_id AS predicted,
         class_id = label AS correct, confidence
  FROM scored WHERE label IS NOT NULL AND class_id IS NOT NULL
)
"""

TOP_CLASS_SQL = f"""WITH {SCORED}
SELECT prediction_id, run_id, task, class_id, confidence, confidence_pct FROM scored"""

ATTACH_CLASS_NAMES_SQL = f"""WITH {SCORED},
names AS (SELECT DISTINCT ON (task, class_id) task, class_id, class_name FROM class_names ORDER BY task, class_id)
SELECT s.prediction_id, s.task, s.class_id, n.class_name
FROM scored s LEFT JOIN names n ON n.task = s.task AND n.class_id = s.class_id"""

COMPARE_WITH_TRUTH_SQL = f"""WITH {SCORED}
SELECT prediction_id, run_id, sample_id, label, predicted, correct FROM cwt"""

CONFUSION_MATRIX_SQL = f"""WITH {SCORED},
c AS (SELECT run_id, label, predicted, count(*) AS n FROM cwt GROUP BY run_id, label, predicted)
SELECT run_id, label, predicted, CAST(n AS BIGINT) AS n,
       100.0 * n / sum(n) OVER (PARTITION BY run_id, label) AS row_pct
FROM c"""

BINARY_METRICS_SQL = f"""WITH {SCORED},
c AS (
  SELECT run_id, count(*) AS n,
    count_if(label = 1 AND predicted = 1) AS tp, count_if(label <> 1 AND predicted = 1) AS fp,
    count_if(label = 1 AND predicted <> 1) AS fn, count_if(label <> 1 AND predicted <> 1) AS tn
  FROM cwt WHERE task = 'alarm' GROUP BY run_id
),
m AS (
  SELECT *,
    CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec
  FROM c
)
SELECT run_id, CAST(n AS BIGINT) AS n, accuracy, prec AS precision, rec AS recall,
  CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1,
  CAST(fn AS BIGINT) AS false_negatives
FROM m"""

CLASS_REPORT_SQL = f"""WITH {SCORED},
by_label AS (SELECT run_id, label AS class_id, count(*) AS support, count_if(correct) AS hits FROM cwt GROUP BY ALL),
pred AS (SELECT run_id, predicted AS class_id, count(*) AS npred FROM cwt GROUP BY ALL),
acc AS (SELECT run_id, avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) AS accuracy FROM cwt GROUP BY run_id),
j AS (
  SELECT run_id, class_id, coalesce(support, 0) AS support, coalesce(hits, 0) AS hits, coalesce(npred, 0) AS npred
  FROM by_label FULL JOIN pred USING (run_id, class_id)
),
r AS (
  SELECT *, CASE WHEN npred = 0 THEN 0.0 ELSE hits / npred END AS prec,
            CASE WHEN support = 0 THEN 0.0 ELSE hits / support END AS rec
  FROM j
)
SELECT run_id, class_id, CAST(support AS BIGINT) AS support, prec AS precision, rec AS recall,
  CASE WHEN prec + rec = 0 THEN 0.0 ELSE 2 * prec * rec / (prec + rec) END AS f1, accuracy
FROM r JOIN acc USING (run_id)"""

CROSS_ENTROPY_SQL = f"""WITH {SCORED},
p AS (
  SELECT run_id, label, class_id,
    greatest(coalesce(CASE WHEN isnan(scores[label + 1]) THEN 0.0 ELSE CAST(scores[label + 1] AS DOUBLE) END, 0.0), 1e-7) AS p
  FROM scored WHERE label IS NOT NULL AND label >= 0 AND label < len(scores)
)
SELECT run_id, CAST(count(*) AS BIGINT) AS n, avg(-ln(p)) AS loss,
  avg(CASE WHEN class_id IS NOT NULL AND class_id = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM p GROUP BY run_id"""

SLICED_METRICS_SQL = f"""WITH {SCORED}
SELECT run_id, device_id, CAST(count(*) AS BIGINT) AS n,
  avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) AS accuracy, avg(confidence) AS mean_confidence
FROM cwt GROUP BY run_id, device_id"""

TOP_CONFUSIONS_SQL = f"""WITH {SCORED},
c AS (SELECT run_id, label, predicted, count(*) AS n FROM cwt WHERE label <> predicted GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, label, predicted) AS rank FROM c)
SELECT run_id, CAST(rank AS INTEGER) AS rank, label, predicted, CAST(n AS BIGINT) AS n FROM r WHERE rank <= 3"""

PREDICTION_COMMANDS_SQL = f"""WITH {SCORED},
names AS (SELECT DISTINCT ON (task, class_id) task, class_id, class_name FROM class_names ORDER BY task, class_id),
c AS (
  SELECT s.prediction_id, s.device_id, timezone('UTC', s.ts) AS ts,
    CASE WHEN s.task = 'alarm' AND s.class_id = 1 THEN 'ON'
         WHEN s.task = 'alarm' AND s.class_id = 0 THEN 'OFF'
         WHEN s.task = 'keyword' AND n.class_name = 'enable' THEN 'ON'
         WHEN s.task = 'keyword' AND n.class_name = 'disable' THEN 'OFF' END AS command
  FROM scored s LEFT JOIN names n ON n.task = s.task AND n.class_id = s.class_id
  WHERE s.class_id IS NOT NULL AND s.confidence >= 0.0
)
SELECT * FROM c WHERE command IS NOT NULL"""

MONITOR_PREDICTIONS_SQL = f"""WITH {SCORED},
m AS (
  SELECT *, list_bool_or(list_transform(scores, lambda x: coalesce(isnan(x), false)))
            OR list_sum(list_transform(scores, lambda x: coalesce(CAST(x AS DOUBLE), 0.0))) = 0 AS invalid
  FROM scored
)
SELECT run_id, date_trunc('day', timezone('UTC', ts)) AS window_start, CAST(count(*) AS BIGINT) AS n,
  count_if(invalid) / count(*) AS invalid_share,
  avg(CASE WHEN NOT invalid THEN confidence END) AS mean_confidence,
  CAST(count(label) AS BIGINT) AS labelled,
  CASE WHEN count(label) > 0 THEN count_if(label IS NOT NULL AND class_id = label) / count(label) END AS accuracy
FROM m GROUP BY run_id, date_trunc('day', timezone('UTC', ts))"""

RUN_LOG = f"""{SCORED},
acc AS (SELECT run_id, count(*) AS n, avg(CASE WHEN correct THEN 1.0 ELSE 0.0 END) AS accuracy FROM cwt GROUP BY run_id),
run_log AS (
  SELECT r.run_id, r.model, r.task, r.precision, CAST(coalesce(a.n, 0) AS BIGINT) AS n_labelled, a.accuracy,
    r.size_kb, r.ram_kb, r.latency_ms, r.config
  FROM model_runs r LEFT JOIN acc a USING (run_id)
)
"""

LOG_RUNS_SQL = f"WITH {RUN_LOG} SELECT * FROM run_log"

COMPARE_MODELS_SQL = f"""WITH {RUN_LOG}
SELECT task, run_id, accuracy, size_kb, latency_ms,
  CAST(dense_rank() OVER (PARTITION BY task ORDER BY accuracy DESC) AS INTEGER) AS rank
FROM run_log WHERE accuracy IS NOT NULL"""

SELECT_DEPLOYABLE_SQL = f"""WITH {RUN_LOG},
grid AS (SELECT b.*, t.task FROM device_budgets b, (SELECT unnest(['alarm', 'image', 'keyword']) AS task) t),
j AS (
  SELECT g.device_class, g.task, r.run_id, r.accuracy, r.size_kb
  FROM grid g LEFT JOIN run_log r ON r.task = g.task AND r.accuracy IS NOT NULL
    AND r.size_kb <= g.max_size_kb AND r.ram_kb IS NOT NULL AND r.ram_kb <= g.max_ram_kb
    AND r.latency_ms <= g.max_latency_ms AND r.accuracy >= g.min_accuracy
),
best AS (
  SELECT *, row_number() OVER (PARTITION BY device_class, task
    ORDER BY accuracy DESC NULLS LAST, size_kb ASC NULLS LAST, run_id ASC NULLS LAST) AS rn
  FROM j
)
SELECT device_class, task, run_id, accuracy,
  CASE WHEN accuracy > 0.85 THEN 'good' WHEN accuracy >= 0.70 THEN 'acceptable' WHEN accuracy IS NOT NULL THEN 'poor' END AS band
FROM best WHERE rn = 1"""
