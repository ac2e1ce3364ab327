"""What devices understood: the keywords of each session of each voice stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions import dsp
from fleetlake.functions.common import copies_once
from fleetlake.operators import frames as fr
from fleetlake.operators import spotting as sp
from fleetlake.plans import keyword_models as km
from fleetlake.plans.speakers import take_windows
from fleetlake.session import run_dir
from fleetlake.sources.tables import read_table


def report_sessions(spark: SparkSession, frames: DataFrame, model_path: str, out: str) -> DataFrame:
    """Keywords per stream and session by the model saved at ``model_path``; writes every window's scores."""
    model = km.load_keyword_model(spark, model_path)
    scores = sp.score_windows(sp.stream_windows(frames), model.net, model.mean, model.std)
    scores.write.parquet(out + "/scores")
    arrivals = copies_once(frames.select("frame_id", "device_id", "stream_id", "received_at"))
    return sp.session_keywords(fr.activity_sessions(arrivals), spark.read.schema(scores.schema).parquet(out + "/scores"))


def run_keyword_session_report(spark: SparkSession, base: str, epochs: int = km.EPOCHS) -> DataFrame:
    """Trains a keyword model on all voice takes, saves it, and reports the sessions of all voice streams with it."""
    out = run_dir(spark, "keyword_session_report")
    take_windows(read_table(spark, base, "voice_takes")).write.parquet(out + "/takes")
    takes = spark.read.parquet(out + "/takes").withColumn("split", F.lit("train"))
    model = km.train_keyword(takes, km.keyword_spec(), dsp.N_COEFFS, epochs, km.LEARNING_RATE)
    km.save_keyword_model(spark, model, out + "/model")
    return report_sessions(spark, read_table(spark, base, "voice_frames"), out + "/model", out)
