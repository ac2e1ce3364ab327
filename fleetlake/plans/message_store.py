"""A message store that stays readable for years.

Messages land in many small files, by the UTC hour in which they arrived. ``compact`` merges the hours
that have landed since the last run into one table of whole days, with each message once and files of
a useful size. Days change as a whole: readers see a day as it was or as it is, never in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.sources.parts import Change, PartedTables
from fleetlake.sources.schemas import SENSOR_MESSAGES

FILE_BYTES = 128 * 1024 * 1024
_MESSAGES = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SENSOR_MESSAGES)
_REPORT = "day date, messages bigint, payload_bytes bigint, files_before bigint, files_after bigint"


def _day(part: str) -> str:
    return part[:10]


class MessageStore:
    """A store of ``sensor_messages`` under ``root``."""

    def __init__(self, spark: SparkSession, root: str, file_bytes: int = FILE_BYTES):
        self.spark, self.file_bytes = spark, file_bytes
        self.tables = PartedTables(
            spark, root, {"landed": _MESSAGES, "merged": _MESSAGES, "days": "messages bigint, payload_bytes bigint"}
        )

    def land(self, messages: DataFrame) -> None:
        """Adds messages as they come, copies included, in files of their own for each hour of arrival."""
        second = F.unix_seconds("received_at")
        hour = F.floor(second / 3600) % 24
        # Day numbers don't depend on the session's time zone.
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(second / 86400).cast("int"))
        part = F.concat(day.cast("string"), F.lit("-"), F.lpad(hour.cast("string"), 2, "0"))
        self.tables.commit([Change("landed", messages.select(*SENSOR_MESSAGES.names, part.alias("part")))])

    def messages(self) -> DataFrame:
        """Every message once, merged or not."""
        merged, landed = (self.tables.read(name).select(*SENSOR_MESSAGES.names) for name in ("merged", "landed"))
        return merged.unionByName(landed).dropDuplicates(["message_id"]) if self.tables.parts("landed") else merged

    def compact(self) -> DataFrame:
        """Merges the days for which messages have landed since the last run.

        Returns one row for each day of the store: day, messages, payload_bytes, and its data files before
        and after. A day has one file for each started ``file_bytes`` of payloads. Days without new
        messages aren't read.
        """
        landed, merged = self.tables.parts("landed"), self.tables.parts("merged")
        before = dict(merged)
        for part, n in landed.items():
            before[_day(part)] = before.get(_day(part), 0) + n
        due = {_day(part) for part in landed}
        if due:
            new = self.tables.read("landed").withColumn("part", F.substring("part", 1, 10))
            rows = new.unionByName(self.tables.read("merged", due))
            size = F.length("payload").cast("bigint").alias("size")
            sizes = rows.select("part", "message_id", size).dropDuplicates(["part", "message_id"])
            days = sizes.groupBy("part").agg(
                F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("size"), F.lit(0)).alias("payload_bytes")
            )
            self.tables.commit([Change("days", days, due)])
            n_files = 1 + F.floor(F.col("payload_bytes") / self.file_bytes)
            place = F.pmod(F.xxhash64("message_id"), n_files).alias("place")
            placed = rows.join(self.tables.read("days", due), "part").select(*rows.columns, place)
            # Dealt out by day and file, which is also enough to drop copies without moving rows again.
            once = placed.repartition("part", "place").dropDuplicates(["part", "place", "message_id"])
            self.tables.commit([Change("merged", once.drop("place"), due, dealt=True), Change("landed", replaces=landed)])
            self.tables.remove_superseded()
        after = self.tables.parts("merged")
        counts = [(day, before[day], after[day]) for day in after]
        numbers = self.spark.createDataFrame(counts, "part string, files_before bigint, files_after bigint")
        report = self.tables.read("days").join(numbers, "part").withColumn("day", F.col("part").cast("date"))
        return report.select(*[field.split()[0] for field in _REPORT.split(", ")])
