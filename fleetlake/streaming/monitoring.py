"""Streaming health of deployed models: the daily monitoring table kept up to date from a stream
of logged predictions.

Logged predictions land as files and are read as a stream with their explicit schema. Each
micro-batch is stored by UTC day, and the days it touches are computed anew from all their stored
predictions, as the batch job does, and replace their part of the monitoring table. So copies count
once and late predictions count in full, however late they land, and a replayed batch rewrites what
it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fleetlake.operators import metrics as mt
from fleetlake.sources import files
from fleetlake.sources.schemas import SCHEMAS

MONITOR_COLUMNS = [
    "run_id", "window_start", "n", "invalid_share", "mean_confidence", "labelled", "accuracy",
]
_TABLE = (
    "run_id string, window_start timestamp, n bigint, invalid_share double, mean_confidence double, "
    "labelled bigint, accuracy double, day bigint"
)


class PredictionMonitor:
    """Paths and batch logic of one monitoring job writing its table under ``out``."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.table_path = out.rstrip("/") + "/daily"
        self.store = out.rstrip("/") + "/_state/predictions"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        day = F.floor(F.unix_seconds("ts") / 86400).cast("bigint")
        files.write_partitions(
            batch.distinct().withColumn("day", day).withColumn("batch_id", F.lit(batch_id)), self.store, ["day", "batch_id"]
        )
        # One number for each day of the batch.
        days = [r.day for r in batch.select(day.alias("day")).distinct().collect()]
        if not days:
            return
        schema = StructType(SCHEMAS["predictions"].fields + [StructField("day", LongType()), StructField("batch_id", LongType())])
        stored = self.spark.read.schema(schema).parquet(self.store)
        daily = mt.monitor_predictions(stored.where(F.col("day").isin(days)).drop("day", "batch_id").distinct())
        daily = daily.select(*MONITOR_COLUMNS, F.floor(F.unix_seconds("window_start") / 86400).cast("bigint").alias("day"))
        files.write_partitions(daily, self.table_path, ["day"])

    def start(self, landing: str, checkpoint: str, max_files_per_trigger: int = 1):
        stream = (
            self.spark.readStream.schema(SCHEMAS["predictions"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing)
        )
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def table(self) -> DataFrame:
        return self.spark.read.schema(_TABLE).parquet(self.table_path).select(*MONITOR_COLUMNS)
