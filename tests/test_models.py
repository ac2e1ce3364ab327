"""Trained models against their acceptance targets: held-out accuracy, valid probabilities,
device-style rescoring, and the laws of the model-driven decision loop."""

from pyspark.sql import functions as F

from fleetlake.plans import alarm, image_models, images
from fleetlake.session import latest_run


def _accuracy(df, truth, pred="prediction"):
    r = df.agg(F.avg((F.col(pred) == F.col(truth)).cast("double")).alias("a"), F.count(F.lit(1)).alias("n")).first()
    return r["a"], r["n"]


def test_alarm_models_beat_the_majority_class(spark, data_dir):
    truth = alarm.labelled_split(spark, data_dir).select("reading_id", "alarm")
    for job in (alarm.run_train_logistic, alarm.run_train_boosted):
        scored = job(spark, data_dir).join(truth, "reading_id")
        acc, n = _accuracy(scored, "alarm")
        positive = scored.agg(F.avg("alarm")).first()[0]
        assert n > 0 and acc >= max(positive, 1 - positive) + 0.05
        bad = scored.where(
            (F.col("probability") < 0) | (F.col("probability") > 1)
            | (F.col("prediction") != F.when(F.col("probability") >= 0.5, 1).otherwise(0))
        )
        assert bad.count() == 0


def test_exported_parameters_rescore_like_the_pipeline(spark, data_dir):
    params = alarm.run_audit_linear_export(spark, data_dir)
    assert [r.pos for r in params.orderBy("pos").collect()] == list(range(12))
    report = spark.read.parquet(latest_run(spark, "audit_linear_export") + "/report").first()
    assert report["differing"] <= 0.001 * report["rows"]


def test_training_job_reports_both_models(spark, data_dir):
    rows = {r.model: r for r in alarm.run_alarm_training_job(spark, data_dir).collect()}
    assert set(rows) == {"lr", "gbt"} and rows["lr"].test_rows == rows["gbt"].test_rows
    for r in rows.values():
        assert all(0 <= v <= 1 for v in (r.accuracy, r.precision, r.recall, r.f1))


def test_model_loop_laws(spark, data_dir):
    for r in alarm.run_model_alarm_loop(spark, data_dir).collect():
        assert r.activations <= r.on_commands <= r.readings and r.final_state in ("ON", "OFF")


def test_image_networks_reach_ninety_percent(spark, large_dir):
    labels = images.normalized(spark, large_dir, labelled_only=True).select("image_id", F.col("label").alias("y"))
    for job in (image_models.run_train_image_mlp, image_models.run_train_image_cnn):
        scored = job(spark, large_dir).join(labels, "image_id")
        acc, n = _accuracy(scored, "y", "class_id")
        assert n > 0 and acc >= 0.9
        total = F.aggregate("probabilities", F.lit(0.0), lambda a, v: a + v)
        assert scored.where(F.abs(total - 1) > 1e-4).count() == 0


def test_image_classification_job(spark, large_dir):
    out = image_models.run_image_classification_job(spark, large_dir)
    stored = spark.read.parquet(latest_run(spark, "image_classification_job") + "/predictions")
    acc, n = _accuracy(stored.where("split = 'test' AND label IS NOT NULL"), "label", "class_id")
    assert n > 0 and acc >= 0.9
    assert out.where((F.col("confidence") < 0) | (F.col("confidence") > 1) | F.col("class_name").isNull()).count() == 0


def test_streamed_scores_equal_batch_scores(spark, data_dir):
    import tempfile

    from fleetlake.sources.tables import read_table
    from fleetlake.streaming.scoring import TelemetryScorer

    root = tempfile.mkdtemp(prefix="scoring-")
    # Dealt out at random, so many a message is delivered in a later file first.
    read_table(spark, data_dir, "sensor_messages").repartition(3).write.parquet(root + "/landing")
    models = {kind: alarm.alarm_model(spark, data_dir, kind) for kind in ("lr", "gbt")}
    scorer = TelemetryScorer(spark, root + "/scores", models, buckets=1)
    scorer.start(root + "/landing", root + "/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in scorer.table().collect())
    want = sorted(tuple(r) for r in alarm.run_score_models(spark, data_dir).collect())
    assert len(got) == len(want) > 0 and got == want
