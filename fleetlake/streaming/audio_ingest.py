"""Streaming audio ingest: WebSocket frames to exact fixed-size slices per stream.

The frame log is read as a stream of files with its explicit schema. Each micro-batch routes
frames (audio, config, ignored, invalid), decodes audio frames to 16-bit samples, and writes the
non-audio frames to a side table. Frames can land slightly out of order, so audio frames are held
until the arrival clock (latest ``received_at`` seen) has passed them by ``reorder_seconds``.
Per stream, the held frames up to the highest seq that is old enough are then released in seq
order (gaps spliced over, one frame per seq, lowest frame id), appended to the stream's carried
samples and cut into slices of exactly ``size`` samples, numbered on from the stream's last
slice. The remainder carries over and is never emitted on its own.

State (held frames, per-stream carry / next seq / slice count, the clock) is a set of Parquet
tables versioned by batch id, and slices are written into the batch's own partition, so a
replayed batch rewrites what it wrote before and a restart neither loses nor repeats slices.
``drain`` releases every held frame once the input is known to be complete, and keeps the streams'
new positions for input that comes all the same.

A frame behind its stream's released position is nearly always a repeat. All frames are kept by batch,
and the keys of those behind beside them. ``table`` looks the keys up among the frames of earlier batches and
cuts the streams of those that repeat none anew, so no sample is lost however late a frame lands. A batch
itself reads no earlier frames, so it doesn't get slower as they add up.

The cut runs per stream in ``applyInPandas`` on one batch's released frames, so its size is
bounded by the batch, not by the stream.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import frames as fr
from fleetlake.sources import files
from fleetlake.sources.schemas import SCHEMAS

DEFAULT_REORDER_SECONDS = 30
_CUT_INPUT = "stream_id bigint, kind string, seq bigint, device_id string, samples array<smallint>, emitted bigint"
_CUT_OUTPUT = (
    "stream_id bigint, kind string, slice_no bigint, device_id string, samples array<smallint>, next_seq bigint"
)
_HELD = "stream_id bigint, seq bigint, frame_id bigint, device_id string, received_at timestamp, samples array<smallint>"
#: Frames as they landed, so that they can be cut anew.
_FRAMES = "stream_id bigint, seq bigint, frame_id bigint, device_id string, received_at timestamp, payload binary"
#: Frames that landed behind their stream's released position.
_BEHIND = "stream_id bigint, seq bigint, frame_id bigint, batch_id bigint"
_STATE = "stream_id bigint, device_id string, next_seq bigint, emitted bigint, carry array<smallint>"


def _cutter(size: int):
    def cut(pdf: pd.DataFrame) -> pd.DataFrame:
        stream = int(pdf["stream_id"].iloc[0])
        state = pdf[pdf["kind"] == "s"]
        new = pdf[pdf["kind"] == "f"].sort_values("seq")
        carry = np.asarray(state["samples"].iloc[0], dtype=np.int16) if len(state) else np.zeros(0, np.int16)
        emitted = int(state["emitted"].iloc[0]) if len(state) else 0
        next_seq = int(state["seq"].iloc[0]) + 1 if len(state) else None
        devices = [d for d in list(state["device_id"]) + list(new["device_id"]) if d is not None]
        device = min(devices) if devices else None
        parts = [carry] + [np.asarray(s, dtype=np.int16) for s in new["samples"]]
        buf = np.concatenate(parts) if len(parts) > 1 else carry
        if len(new):
            next_seq = int(new["seq"].max()) + 1
        n = len(buf) // size
        out = {
            "stream_id": [stream] * (n + 1),
            "kind": ["slice"] * n + ["state"],
            "slice_no": [emitted + k + 1 for k in range(n)] + [emitted + n],
            "device_id": [device] * (n + 1),
            "samples": [buf[k * size : (k + 1) * size] for k in range(n)] + [buf[n * size :]],
            "next_seq": [next_seq] * (n + 1),
        }
        return pd.DataFrame(out)

    return cut


class AudioIngest:
    """Paths and batch logic of one audio ingest job writing under ``out``."""

    def __init__(
        self, spark: SparkSession, out: str, size: int = fr.SLICE, reorder_seconds: int = DEFAULT_REORDER_SECONDS
    ):
        self.spark = spark
        self.out = out.rstrip("/")
        self.size = int(size)
        self.reorder = int(reorder_seconds)
        self.slices = f"{self.out}/slices"
        self.side = f"{self.out}/side_frames"
        self.held = f"{self.out}/_state/held"
        self.streams = f"{self.out}/_state/streams"
        self.clock = f"{self.out}/_state/clock"
        self.drained = f"{self.out}/_state/drained"
        self.frames = f"{self.out}/_state/frames"
        self.late = f"{self.out}/_state/late"

    def _state_before(self, batch_id: int):
        below = batch_id if batch_id >= 0 else -batch_id
        v = files.latest_version(self.spark, self.clock, below=below)
        if v is None:
            return (
                self.spark.createDataFrame([], _HELD),
                self.spark.createDataFrame([], _STATE),
                None,
            )
        read = self.spark.read.parquet
        clock = read(files.version_path(self.clock, v)).first()["clock"]
        if v in files.versions(self.spark, self.drained):
            return self.spark.createDataFrame([], _HELD), read(files.version_path(self.drained, v)), clock
        return read(files.version_path(self.held, v)), read(files.version_path(self.streams, v)), clock

    def _keep_frames(self, audio: DataFrame, streams: DataFrame, batch_id: int) -> None:
        """Keeps the batch's frames, and the keys of those that should have been cut before."""
        files.write_partitions(audio.withColumn("batch_id", F.lit(batch_id)), self.frames, ["batch_id"])
        behind = audio.join(streams.select("stream_id", "next_seq"), "stream_id").where(F.col("seq") < F.col("next_seq"))
        behind = behind.groupBy("stream_id", "seq").agg(F.min("frame_id").alias("frame_id"))
        files.write_partitions(behind.withColumn("batch_id", F.lit(batch_id)), self.late, ["batch_id"])

    def _late_streams(self) -> DataFrame:
        """Streams with a frame that landed behind their released position and repeats none landed before."""
        behind = self.spark.read.schema(_BEHIND).parquet(self.late)
        kept = self._frames().select("stream_id", "seq", F.col("frame_id").alias("_kept"), F.col("batch_id").alias("_batch"))
        repeats = behind.join(kept, ["stream_id", "seq"]).where("_batch < batch_id AND _kept <= frame_id")
        late = behind.join(repeats.select("stream_id", "seq", "batch_id"), ["stream_id", "seq", "batch_id"], "left_anti")
        return late.select("stream_id").distinct()

    def _frames(self) -> DataFrame:
        return self.spark.read.schema(_FRAMES + ", batch_id bigint").parquet(self.frames)

    def process(self, batch: DataFrame, batch_id: int, release_all: bool = False) -> None:
        spark = self.spark
        held, streams, clock = self._state_before(batch_id)
        routed = fr.route_frames(batch).persist()
        try:
            side = routed.where(F.col("route") != "audio").select(
                "frame_id", "device_id", "stream_id", "seq", "received_at", "kind", "route",
                F.col("payload").cast("string").alias("text"),
            )
            files.write_partitions(side.withColumn("batch_id", F.lit(batch_id)), self.side, ["batch_id"])
            audio = fr.unpack_audio(routed).select(*[c.split()[0] for c in _HELD.split(", ")])
            if not release_all:
                landed = routed.where(F.col("route") == "audio").select(*[c.split()[0] for c in _FRAMES.split(", ")])
                self._keep_frames(landed, streams, batch_id)
            frames = audio.unionByName(held)
            frames = frames.join(streams.select("stream_id", "next_seq"), "stream_id", "left").where(
                F.col("next_seq").isNull() | (F.col("seq") >= F.col("next_seq"))
            )
            frames = frames.groupBy("stream_id", "seq").agg(
                F.min_by(F.struct("frame_id", "device_id", "received_at", "samples"), F.col("frame_id")).alias("f")
            ).select("stream_id", "seq", "f.*")
            frames = frames.persist()
            seen = frames.agg(F.max("received_at")).first()[0]
            if clock is None or (seen is not None and seen > clock):
                clock = seen
            if release_all or clock is None:
                frames = frames.withColumn("_go", F.lit(True))
            else:
                old_enough = F.col("received_at") <= F.lit(clock) - F.expr(f"INTERVAL {self.reorder} SECONDS")
                upto = frames.where(old_enough).groupBy("stream_id").agg(F.max("seq").alias("_upto"))
                frames = frames.join(upto, "stream_id", "left").withColumn(
                    "_go", F.coalesce(F.col("seq") <= F.col("_upto"), F.lit(False))
                )
            released = frames.where("_go").select(
                "stream_id", F.lit("f").alias("kind"), "seq", "device_id", "samples", F.lit(None).cast("bigint").alias("emitted")
            )
            carried = streams.select(
                "stream_id", F.lit("s").alias("kind"), (F.col("next_seq") - 1).alias("seq"), "device_id",
                F.col("carry").alias("samples"), "emitted",
            )
            cut = released.unionByName(carried).groupBy("stream_id").applyInPandas(_cutter(self.size), _CUT_OUTPUT)
            cut = cut.persist()
            files.write_partitions(
                cut.where(F.col("kind") == "slice")
                .select("stream_id", "slice_no", "device_id", "samples")
                .withColumn("batch_id", F.lit(batch_id)),
                self.slices,
                ["batch_id"],
            )
            state = cut.where(F.col("kind") == "state").select(
                "stream_id", "device_id", "next_seq", F.col("slice_no").alias("emitted"), F.col("samples").alias("carry")
            )
            if release_all:
                files.write_version(state, self.drained, -batch_id - 1)
            else:
                files.write_version(
                    frames.where(~F.col("_go")).select(*[c.split()[0] for c in _HELD.split(", ")]), self.held, batch_id
                )
                files.write_version(state, self.streams, batch_id)
                files.write_version(spark.createDataFrame([(clock,)], "clock timestamp"), self.clock, batch_id)
            cut.unpersist()
            frames.unpersist()
        finally:
            routed.unpersist()

    def start(self, landing: str, checkpoint: str, max_files_per_trigger: int = 1):
        stream = (
            self.spark.readStream.schema(SCHEMAS["audio_frames"])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing)
        )
        return (
            stream.writeStream.foreachBatch(lambda df, bid: self.process(df, bid))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def drain(self) -> None:
        """Release every held frame into slices; for a log whose input is complete."""
        last = files.latest_version(self.spark, self.clock)
        if last is None or last in files.versions(self.spark, self.drained):
            return
        self.process(self.spark.createDataFrame([], SCHEMAS["audio_frames"]), -(last + 1), release_all=True)

    def table(self) -> DataFrame:
        schema = "stream_id bigint, slice_no bigint, device_id string, samples array<smallint>, batch_id bigint"
        slices = self.spark.read.schema(schema).parquet(self.slices).select("stream_id", "slice_no", "device_id", "samples")
        late = self._late_streams()
        frames = self._frames().join(late, "stream_id", "left_semi")
        again = fr.rechunk_slices(frames, self.size)
        return slices.join(late, "stream_id", "left_anti").unionByName(again.select(*slices.columns))
