"""Streaming scoring of live telemetry with the saved alarm pipelines.

The message log is read as a stream. Each valid reading becomes the device's 12-value feature row and is
scored by every given pipeline, once. Its prediction events (device, model, class, probability, epoch
seconds) are kept by message: if an earlier delivery of a message lands later, its event takes the place of
the one written before. So there is one event for each message and model, as in the batch job.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import telemetry as tm
from fleetlake.plans.alarm import reading_features, score_events
from fleetlake.sources.parts import Change
from fleetlake.streaming.live import BUCKETS, LiveTable, bucket_of, day_of

EVENT_COLUMNS = ["message_id", "device_id", "model", "prediction", "probability", "timestamp"]


class TelemetryScorer(LiveTable):
    """Prediction events of ``models`` for a landed message log."""

    source = "sensor_messages"
    schemas = {
        "events": "message_id bigint, device_id string, model string, prediction int, probability double, "
        "timestamp bigint, message string, received_at timestamp"
    }

    def __init__(self, spark: SparkSession, root: str, models: dict[str, PipelineModel], buckets: int = BUCKETS):
        super().__init__(spark, root, buckets)
        self.models = models

    def changes(self, batch: DataFrame) -> list[Change]:
        deliveries = tm.dedupe_deliveries(tm.parse_telemetry(batch))
        valid = self.hold(tm.drop_invalid_readings(deliveries))
        part = F.concat(bucket_of("device_id", self.buckets), F.lit("-"), day_of("event_time").cast("string"))
        # Deliveries of one message share its device's time, and so a part.
        about = valid.select("message_id", tm.delivery_key().alias("message"), "received_at", part.alias("part"))
        new = score_events(reading_features(valid), self.models).select(EVENT_COLUMNS).join(about, "message_id")
        parts = [r.part for r in about.where(F.col("part").isNotNull()).select("part").distinct().collect()]
        events = self.tables.read("events", parts).unionByName(new)
        row, order = F.struct(*EVENT_COLUMNS, "received_at"), F.struct("received_at", "message_id")
        once = events.groupBy("part", "message", F.col("model").alias("_model")).agg(F.min_by(row, order).alias("row"))
        return [Change("events", once.select("part", "message", "row.*"), parts)] if parts else []

    def table(self) -> DataFrame:
        return self.tables.read("events").select(*EVENT_COLUMNS)
