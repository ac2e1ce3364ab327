"""Weekly retraining of the alarm model: a new model goes into service only if it beats the one there.

Each week is predicted by models that learned from earlier weeks only. Records and promoted pipelines are
kept in a folder, so a new process goes on where the last one stopped.
"""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.common import real
from fleetlake.operators import models as md
from fleetlake.plans.alarm import distinct_readings
from fleetlake.session import run_dir
from fleetlake.sources.files import list_names
from fleetlake.sources.schemas import READING_COLUMNS

_RECORD = (
    "week int, train_rows bigint, test_rows bigint, candidate_accuracy double, champion_accuracy double, "
    "promoted boolean, model string"
)


def week_number(ts: Column) -> Column:
    """Weeks from Monday 00:00 UTC, counted from the one that holds 1 January 1970, a Thursday."""
    return F.floor((F.floor(F.unix_seconds(ts) / 86400) + 3) / 7).cast("int")


def week_start(week: Column) -> Column:
    return F.timestamp_seconds((week.cast("bigint") * 7 - 3) * 86400)


class ModelPromotion:
    """The alarm model in service and the record of every weekly contest, kept in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def log(self) -> DataFrame:
        """One row per judged week."""
        path = f"{self.folder}/run_log"
        if not list_names(self.spark, path):
            return self.spark.createDataFrame([], _RECORD)
        return self.spark.read.schema(_RECORD).parquet(path)

    def champion(self, week: int) -> PipelineModel | None:
        """The saved pipeline that was in service when ``week`` began."""
        model = self.log().where(F.col("promoted") & (F.col("week") < week)).agg(F.max_by("model", "week")).first()[0]
        return None if model is None else PipelineModel.load(f"{self.folder}/models/{model}")

    def judge(self, rows: DataFrame) -> DataFrame:
        """Judges each week of ``rows`` that has no record yet, in order, and returns the log.

        ``rows`` are distinct labelled readings with their ``week``; the first week only trains. The driver
        holds one row of counts per week.
        """
        present = [F.count_if(real(F.col(c))).alias(c) for c in READING_COLUMNS]
        weeks = rows.groupBy("week").agg(F.count(F.lit(1)).alias("n"), *present).orderBy("week").collect()
        done = {r.week for r in self.log().select("week").collect()}
        for place, tested in enumerate(weeks[1:], start=1):
            if tested.week not in done:
                earlier = weeks[:place]
                unseen = [c for c in READING_COLUMNS if not any(w[c] for w in earlier)]
                self._judge_week(rows, tested.week, sum(w.n for w in earlier), tested.n, unseen)
        return self.log()

    def _judge_week(self, rows: DataFrame, week: int, train_rows: int, test_rows: int, unseen: list[str]) -> None:
        # A feature without any training value has no mean; its missing values count as 0.
        train = rows.where(F.col("week") < week).withColumns({c: F.lit(0.0) for c in unseen})
        candidate, champion = md.fit_alarm_model(train, "lr"), self.champion(week)
        tested = rows.where(F.col("week") == week)
        reached = _accuracy(candidate, tested)
        to_beat = None if champion is None else _accuracy(champion, tested)
        promoted = to_beat is None or reached > to_beat
        # The record names the saved model, so one left behind by a run that failed is never used.
        model = f"{week}-{uuid.uuid4().hex[:12]}" if promoted else None
        if promoted:
            candidate.save(f"{self.folder}/models/{model}")
        record = self.spark.createDataFrame([(week, train_rows, test_rows, reached, to_beat, promoted, model)], _RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.folder}/run_log")


def _accuracy(model: PipelineModel, rows: DataFrame) -> float:
    scored = md.score_alarm(model, rows, ["alarm"])
    return scored.agg(F.avg((F.col("prediction") == F.col("alarm")).cast("double"))).first()[0]


def labelled_weeks(readings: DataFrame) -> DataFrame:
    """The labelled ones of distinct readings, with their week."""
    rows = readings.where(F.col("alarm").isNotNull())
    return rows.select("reading_id", *READING_COLUMNS, "alarm", week_number(F.col("ts")).alias("week"))


def run_model_promotion_job(spark: SparkSession, base: str) -> DataFrame:
    """Each week's accuracy of a newly trained alarm model and of the one in service, and which one stays.

    Readings are written once by week, so that training and testing read only the weeks they need.
    """
    out = run_dir(spark, "model_promotion_job")
    readings = labelled_weeks(distinct_readings(spark, base))
    readings.write.partitionBy("week").parquet(out + "/readings")
    rows = spark.read.schema(readings.schema).parquet(out + "/readings")
    return ModelPromotion(spark, out).judge(rows).select(
        week_start(F.col("week")).alias("week_start"),
        "train_rows", "test_rows", "candidate_accuracy", "champion_accuracy", "promoted",
    )
