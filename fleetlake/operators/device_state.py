"""An idempotent device state table, merged one batch of alarm commands at a time.

Each batch is kept as one row per device: its readings and ON commands, and its latest command by event
time, then seq, then message id. The state of a device adds up the counts of all batches and takes the
latest of their commands. Merging a batch again, corrected or not, replaces that batch's rows and nothing
else, and they count only once they are written in full, so a merge that stops at any point can be
repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources import files

STATE_COLUMNS = ["device_id", "state", "last_event_time", "readings", "on_commands"]
_SUMMARY = (
    "device_id string, readings bigint, on_commands bigint, state string, "
    "last_order struct<event_time:timestamp,seq:bigint,message_id:bigint>"
)


def batch_summary(commands: DataFrame) -> DataFrame:
    """Per device of one batch: readings, ON commands and the latest command with its order."""
    order = F.struct("event_time", "seq", "message_id")
    return commands.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("command") == "ON").alias("on_commands"),
        F.max_by(F.col("command"), order).alias("state"),
        F.max(order).alias("last_order"),
    )


def device_state(summaries: DataFrame) -> DataFrame:
    """The state of each device over the summaries of all batches."""
    return summaries.groupBy("device_id").agg(
        F.max_by("state", "last_order").alias("state"),
        F.max("last_order.event_time").alias("last_event_time"),
        F.sum("readings").alias("readings"),
        F.sum("on_commands").alias("on_commands"),
    )


class DeviceStateTable:
    """A device state table at ``path``, with a folder of versions for each batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.batches = f"{path.rstrip('/')}/batches"

    def merge(self, batch_id: str, commands: DataFrame) -> None:
        """Adds the batch's commands, in place of what an earlier merge of the same batch added."""
        folder = f"{self.batches}/{batch_id}"
        files.write_version(batch_summary(commands), folder, (files.latest_version(self.spark, folder) or 0) + 1)

    def current(self) -> DataFrame:
        folders = [f"{self.batches}/{name}" for name in files.list_names(self.spark, self.batches) or []]
        latest = [(folder, files.latest_version(self.spark, folder)) for folder in folders]
        paths = [files.version_path(folder, version) for folder, version in latest if version is not None]
        if not paths:
            return device_state(self.spark.createDataFrame([], _SUMMARY))
        return device_state(self.spark.read.schema(_SUMMARY).parquet(*paths))
