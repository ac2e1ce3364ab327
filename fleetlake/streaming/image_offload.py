"""Streaming image offload: classify image messages and reply with the class name per device.

Image messages are read from the landed message log as a stream with its explicit schema. Copies of
a message share its arrival time, so the ids answered so far are kept by day of arrival, and a batch
looks up the days of its own rows, however late these land. Each micro-batch
decodes messages as ``decode_image_messages`` does; valid ones are offset to [0, 1], scored by
the network in Arrow batches (weights shipped once per Python worker), given the first index of
the maximum score and named from the class dictionary (a broadcast of at most a few hundred rows).
Replies go to ``sensors/<device>/control``; bad messages go to a quarantine. Both are written into
the batch's own partition, so a replayed batch rewrites its own output and nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.topics import topic_matches
from fleetlake.operators import images as im
from fleetlake.operators import networks as nw
from fleetlake.sources import files
from fleetlake.sources.schemas import SENSOR_MESSAGES

REPLY_COLUMNS = ["message_id", "device_id", "topic", "class_id", "class_name"]


def image_replies(decoded: DataFrame, net: nw.Network, class_names: DataFrame) -> DataFrame:
    """One reply per valid decoded message: class id and trimmed class name, topic per device."""
    ok = decoded.where(F.col("status") == "ok").withColumn(
        "x", F.transform("pixels", lambda v: (v + 128).cast("double") / 255.0)
    )
    scored = nw.with_top_class(ok.withColumn("probabilities", nw.probabilities_udf(net)("x")))
    names = class_names.select("class_id", F.trim("class_name").alias("class_name"))
    return scored.join(F.broadcast(names), "class_id", "left").select(
        "message_id",
        "device_id",
        F.concat(F.lit("sensors/"), F.col("device_id"), F.lit("/control")).alias("topic"),
        "class_id",
        "class_name",
    )


class ImageOffload:
    """Paths and batch logic of one image offload job writing under ``out``."""

    def __init__(self, spark: SparkSession, out: str, net: nw.Network, class_names: DataFrame):
        self.spark = spark
        self.out = out.rstrip("/")
        self.net = net
        self.names = class_names
        self.replies = f"{self.out}/replies"
        self.quarantine = f"{self.out}/quarantine"
        self.seen = f"{self.out}/_state/seen"

    def _new_messages(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's messages that no other batch has had; their ids are kept."""
        day = F.floor(F.unix_seconds("received_at") / 86400).cast("bigint")
        ids = batch.select("message_id", day.alias("day")).distinct().withColumn("batch_id", F.lit(batch_id))
        files.write_partitions(ids.repartition("day"), self.seen, ["day", "batch_id"])
        # One number for each day of the batch.
        days = [r.day for r in ids.select("day").distinct().collect()]
        if not days:
            return batch
        seen = self.spark.read.schema("message_id bigint, day bigint, batch_id bigint").parquet(self.seen)
        earlier = seen.where(F.col("day").isin(days) & (F.col("batch_id") < batch_id)).select("message_id")
        return batch.join(earlier, "message_id", "left_anti")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        decoded = im.decode_image_messages(self._new_messages(batch, batch_id)).persist()
        try:
            bad = decoded.where(F.col("status") != "ok").select("message_id", "device_id", "status")
            files.write_partitions(bad.withColumn("batch_id", F.lit(batch_id)), self.quarantine, ["batch_id"])
            replies = image_replies(decoded, self.net, self.names).withColumn("batch_id", F.lit(batch_id))
            # A topic's replies meet in one task, so that a batch writes one file for each topic.
            files.write_partitions(replies.repartition("topic"), self.replies, ["topic", "batch_id"])
        finally:
            batch.unpersist()
            decoded.unpersist()

    def start(self, landing: str, checkpoint: str, max_files_per_trigger: int = 1):
        stream = (
            self.spark.readStream.schema(SENSOR_MESSAGES)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing)
            .where(topic_matches(F.col("topic"), "sensors/+/image"))
        )
        return (
            stream.writeStream.foreachBatch(lambda df, bid: self.process(df, bid))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def table(self) -> DataFrame:
        schema = "message_id bigint, device_id string, class_id int, class_name string, topic string, batch_id bigint"
        return self.spark.read.schema(schema).parquet(self.replies).select(*REPLY_COLUMNS)
