"""How well keyword models understand people they never heard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions import dsp
from fleetlake.functions.common import copies_once
from fleetlake.operators import corpus as cp
from fleetlake.plans import keyword_models as km
from fleetlake.session import run_dir
from fleetlake.sources.tables import read_table

RATE = 16000


def take_windows(takes: DataFrame) -> DataFrame:
    """Features and class of each distinct take, cut or padded with silence to one second."""
    silence = F.array_repeat(F.lit(0).cast("smallint"), RATE)
    rows = cp.with_class(copies_once(takes).withColumn("folder_label", cp.plain_label(F.col("label")))).select(
        F.col("take_id").alias("clip_id"), F.lit(0).alias("window_index"), F.lit(RATE).alias("sample_rate"),
        F.slice(F.concat("samples", silence), 1, RATE).alias("samples"),
        "speaker_id", "setting", "class_id",
    )
    return cp.audio_features(rows, "mfcc", ("speaker_id", "setting", "class_id"))


def speaker_roles(takes: DataFrame) -> DataFrame:
    """Per speaker: takes, and whether 'held out', 'single' (the most takes of the others) or 'many'.

    In the order of their ids, the fourth and fifth of every five speakers are held out. There is one row
    per speaker, so one task can number them.
    """
    speakers = takes.groupBy("speaker_id").agg(F.count(F.lit(1)).alias("takes"))
    place = F.row_number().over(Window.orderBy("speaker_id"))
    speakers = speakers.withColumn("held_out", (place - 1) % 5 >= 3)
    rank = F.row_number().over(Window.partitionBy("held_out").orderBy(F.desc("takes"), "speaker_id"))
    role = F.when(F.col("held_out"), "held out").when(rank == 1, "single").otherwise("many")
    return speakers.select("speaker_id", "takes", role.alias("role"))


def run_speaker_generalization_job(spark: SparkSession, base: str, epochs: int = km.EPOCHS) -> DataFrame:
    """Accuracy on each held-out speaker of a model of many speakers and of a model of one.

    Saves both models, and writes their accuracy by recording setting and the takes they got wrong.
    """
    out = run_dir(spark, "speaker_generalization_job")
    windows = take_windows(read_table(spark, base, "voice_takes").where(F.col("speaker_id").isNotNull()))
    windows.write.parquet(out + "/windows")
    windows = spark.read.parquet(out + "/windows")
    windows = windows.join(speaker_roles(windows).drop("takes"), "speaker_id")
    tested = windows.where("role = 'held out'").withColumnRenamed("class_id", "true_class")
    for model, learns in (("many", "role != 'held out'"), ("single", "role = 'single'")):
        heard = windows.where(learns).withColumn("split", F.lit("train"))
        if heard.isEmpty():
            continue
        trained = km.train_keyword(heard, km.keyword_spec(), dsp.N_COEFFS, epochs, km.LEARNING_RATE)
        km.save_keyword_model(spark, trained, f"{out}/models/{model}")
        scored = km.score_windows(tested, trained).withColumn("model", F.lit(model))
        scored.select("model", "speaker_id", "setting", "clip_id", "true_class", "class_id").write.mode("append").parquet(out + "/scores")
    schema = "model string, speaker_id string, setting string, clip_id bigint, true_class int, class_id int"
    scores = spark.read.schema(schema).parquet(out + "/scores") if not windows.isEmpty() else spark.createDataFrame([], schema)
    right = F.avg((F.col("class_id") == F.col("true_class")).cast("double")).alias("accuracy")
    scores.groupBy("model", "setting").agg(right).write.parquet(out + "/accuracy_by_setting")
    scores.where("class_id != true_class").write.parquet(out + "/misclassified")
    return scores.groupBy("model", "speaker_id").agg(F.count(F.lit(1)).alias("takes"), right)
