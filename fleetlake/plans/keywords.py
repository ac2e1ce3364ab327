"""Jobs over the keyword-audio corpus: ingest, validation, labels, splits, windows, features."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import corpus as cp
from fleetlake.session import run_dir
from fleetlake.sources.tables import read_distinct, read_table


def clips(spark: SparkSession, base: str, check: bool = False) -> DataFrame:
    return read_distinct(spark, base, "audio_clips", check=check)


def ingested(spark: SparkSession, base: str) -> DataFrame:
    return cp.read_audio_clips(read_table(spark, base, "audio_clips"))


def labelled(spark: SparkSession, base: str) -> DataFrame:
    """Distinct clips with class and speaker split (and all clip columns)."""
    c = clips(spark, base).withColumn("folder_label", cp.folder_label(F.col("path")))
    return cp.split_speakers(cp.with_class(c)).drop("folder_label")


def run_read_audio_clips(spark: SparkSession, base: str) -> DataFrame:
    """Ingest the corpus; unreadable clips go to an error table."""
    raw = read_table(spark, base, "audio_clips", check=True)
    cp.unreadable(raw).write.mode("overwrite").parquet(run_dir(spark, "read_audio_clips") + "/errors")
    return cp.read_audio_clips(raw)


def load_wav_corpus(spark: SparkSession, root: str) -> DataFrame:
    """A folder of WAV files, one folder for each label, as clips named by their files.

    Unreadable files are listed with the reason beside the result of the run.
    """
    out = run_dir(spark, "wav_folder")
    cp.read_wav_folder(spark, root).write.parquet(out + "/files")
    files = spark.read.parquet(out + "/files")
    files.where("error IS NOT NULL").select("path", "error").write.parquet(out + "/unreadable")
    return files.select(
        F.regexp_extract("path", r"([0-9]+)\.wav$", 1).cast("bigint").alias("clip_id"),
        "label",
        F.when(F.col("error").isNull(), "ok").otherwise("unreadable").alias("status"),
        "sample_rate", "channels", "bit_depth", "samples",
    )


def run_validate_clips(spark: SparkSession, base: str) -> DataFrame:
    """Flag clips; quarantine those that are not ok."""
    rows = cp.validate_clips(read_table(spark, base, "audio_clips")).select("clip_id", "issues", "ok").distinct()
    out = run_dir(spark, "validate_clips")
    rows.write.mode("overwrite").parquet(out + "/all")
    rows = spark.read.parquet(out + "/all")
    rows.where("not ok").write.mode("overwrite").parquet(out + "/quarantine")
    return rows


def run_merge_corpora(spark: SparkSession, base: str) -> DataFrame:
    """Downloaded and recorded clips in the four training classes."""
    return cp.merge_corpora(ingested(spark, base))


def run_split_speakers(spark: SparkSession, base: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Whole speakers held out for testing by a seeded hash."""
    return cp.split_speakers(cp.merge_corpora(ingested(spark, base)), seed, test_share).select(
        "clip_id", "speaker_id", "split"
    )


def run_class_balance(spark: SparkSession, base: str, min_count: int = 50) -> DataFrame:
    """Clip count and share per split and class, with totals, flagging small classes."""
    return cp.class_balance(cp.split_speakers(cp.merge_corpora(ingested(spark, base))), min_count)


def run_rebalance_weights(spark: SparkSession, base: str) -> DataFrame:
    """Per-clip weights that give every keyword class the same total weight."""
    return cp.rebalance_weights(cp.merge_corpora(ingested(spark, base)))


def run_window_clips(spark: SparkSession, base: str) -> DataFrame:
    """Overlapping one-second windows of every clip."""
    return cp.window_clips(clips(spark, base)).drop("sample_rate")


V1_BEFORE = dt.datetime(2026, 3, 21, tzinfo=dt.timezone.utc)
V2_FROM = dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc)


def run_snapshot_diff(spark: SparkSession, base: str) -> DataFrame:
    """Two versions of the labelled corpus, written partitioned by version, and their diff."""
    c = read_distinct(spark, base, "audio_clips", ["clip_id", "path", "label", "recorded_at"])
    v1 = c.where(F.col("recorded_at") < F.lit(V1_BEFORE)).select("clip_id", "label")
    v2 = cp.with_class(c.withColumn("folder_label", cp.folder_label(F.col("path"))))
    v2 = v2.where(F.col("recorded_at") >= F.lit(V2_FROM)).select("clip_id", F.col("class_name").alias("label"))
    path = run_dir(spark, "snapshot_diff") + "/corpus"
    v1.withColumn("version", F.lit(1)).unionByName(v2.withColumn("version", F.lit(2))).write.mode(
        "overwrite"
    ).partitionBy("version").parquet(path)
    stored = spark.read.parquet(path)
    return cp.snapshot_diff(stored.where("version = 1"), stored.where("version = 2"))


def run_pack_audio(spark: SparkSession, base: str) -> DataFrame:
    """Clips as little-endian 16-bit PCM payloads."""
    return cp.pack_audio(clips(spark, base))


def run_to_pcm16(spark: SparkSession, base: str) -> DataFrame:
    """Float audio converted to 16-bit PCM as the browser client does."""
    c = clips(spark, base)
    floats = F.transform("samples", lambda s: s.cast("double") / 16384.0)
    return c.select("clip_id", cp.to_pcm16(floats).alias("pcm"))


def run_resample_audio(spark: SparkSession, base: str, rate: int = 16000) -> DataFrame:
    """Every clip brought to 16 kHz."""
    return cp.resample_audio(clips(spark, base), rate)


def run_mfe_features(spark: SparkSession, base: str) -> DataFrame:
    """Mel filterbank energies per frame of each one-second window."""
    return cp.audio_features(cp.window_clips(clips(spark, base)), "mfe")


def run_mfcc_features(spark: SparkSession, base: str) -> DataFrame:
    """13 MFCCs per 20 ms frame of each one-second window."""
    return cp.audio_features(cp.window_clips(clips(spark, base)), "mfcc")


def run_augment_audio(spark: SparkSession, base: str, copies: int = 3, seed: int = 42) -> DataFrame:
    """Noisy, shifted and pitch-shifted copies of the training clips (16 kHz, one channel)."""
    train = labelled(spark, base).where(
        (F.col("split") == "train") & (F.col("sample_rate") == 16000) & (F.col("channels") == 1)
    )
    return cp.augment_audio(train.select("clip_id", "class_name", "samples"), copies, seed).select(
        "clip_id", "copy", "augmentation", "class_name", F.size("samples").alias("n_samples"), "samples"
    )


def feature_table(spark: SparkSession, base: str, checked: DataFrame | None = None) -> DataFrame:
    """Windows (1 s, hop 1 s) of ok clips with MFCC features, class and split. ``checked`` is the
    validated corpus when the caller already has it."""
    if checked is None:
        checked = cp.validate_clips(labelled(spark, base))
    ok = checked.where("ok").select("clip_id", "samples", "sample_rate", "class_name", "class_id", "split")
    keep = ("class_name", "class_id", "split")
    return cp.audio_features(cp.window_clips(ok, 1000, 1000, keep), "mfcc", keep)


def run_keyword_dataset_job(spark: SparkSession, base: str) -> DataFrame:
    """Whole corpus job: quarantine invalid clips, write the feature table partitioned by split
    and the class balance beside it."""
    out = run_dir(spark, "keyword_dataset_job")
    # The validated corpus feeds three outputs; it is computed once and kept for the job.
    checked = cp.validate_clips(labelled(spark, base)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        checked.where("not ok").select("clip_id", "issues").write.mode("overwrite").parquet(out + "/quarantine")
        feature_table(spark, base, checked).write.mode("overwrite").partitionBy("split").parquet(out + "/features")
        cp.class_balance(checked.where("ok")).write.mode("overwrite").parquet(out + "/class_balance")
    finally:
        checked.unpersist()
    feats = spark.read.parquet(out + "/features")
    return feats.select("clip_id", "window_index", "class_name", "split", "n_frames")


# Reference SQL (DuckDB) of the corpus queries; the tests run it beside the Spark jobs.
CORPUS = r"""
clips AS (SELECT DISTINCT ON (clip_id) * FROM audio_clips ORDER BY clip_id),
ingested AS (
  SELECT clip_id, lower(regexp_replace(string_split(path, '/')[2], '^\s+|\s+$', '', 'g')) AS folder_label,
    speaker_id, source, sample_rate, CAST(len(samples) AS INTEGER) AS n_samples,
    len(samples) / (sample_rate * channels) AS duration_s
  FROM clips
),
merged AS (
  SELECT clip_id, source, speaker_id,
    CASE WHEN folder_label IN ('enable', 'disable', 'noise') THEN folder_label ELSE 'unknown' END AS class_name
  FROM ingested
),
classed AS (
  SELECT *, CAST(list_position(['enable', 'disable', 'unknown', 'noise'], class_name) - 1 AS INTEGER) AS class_id FROM merged
),
split AS (
  SELECT *, CASE WHEN speaker_id IS NOT NULL
      AND CAST(('0x' || substr(md5('42:' || speaker_id), 1, 8)) AS BIGINT) % 10000 < 2000 THEN 'test' ELSE 'train' END AS split
  FROM classed
)
"""

READ_AUDIO_CLIPS_SQL = f"WITH {CORPUS} SELECT * FROM ingested"

VALIDATE_CLIPS_SQL = f"""WITH {CORPUS},
issues AS (
  SELECT clip_id, list_filter([
      CASE WHEN sample_rate <> 16000 THEN 'rate' END,
      CASE WHEN bit_depth <> 16 THEN 'depth' END,
      CASE WHEN channels <> 1 THEN 'channels' END,
      CASE WHEN len(samples) <> sample_rate THEN 'duration' END,
      CASE WHEN len(list_filter(samples, lambda s: s <> 0)) = 0 THEN 'silent' END,
      CASE WHEN len(list_filter(samples, lambda s: s = -32768 OR s = 32767)) > 0.01 * len(samples) THEN 'clipped' END
    ], lambda x: x IS NOT NULL) AS issues
  FROM clips
)
SELECT clip_id, issues, len(issues) = 0 AS ok FROM issues"""

MERGE_CORPORA_SQL = f"WITH {CORPUS} SELECT * FROM classed"

SPLIT_SPEAKERS_SQL = f"WITH {CORPUS} SELECT clip_id, speaker_id, split FROM split"

CLASS_BALANCE_SQL = f"""WITH {CORPUS},
r AS (SELECT split, class_name, count(*) AS n, grouping(split, class_name) AS g FROM split GROUP BY ROLLUP (split, class_name))
SELECT split, class_name, CAST(n AS BIGINT) AS n,
  n / max(n) OVER (PARTITION BY split, g = 3) AS share, g = 0 AND n < 50 AS small
FROM r"""

REBALANCE_WEIGHTS_SQL = f"""WITH {CORPUS},
c AS (SELECT class_name, count(*) AS n_c FROM merged GROUP BY class_name),
t AS (SELECT sum(n_c) AS n, count(*) AS k FROM c)
SELECT m.clip_id, m.class_name, t.n / (t.k * c.n_c) AS weight FROM merged m JOIN c USING (class_name), t"""

WINDOW_CLIPS_SQL = f"""WITH {CORPUS},
w AS (
  SELECT clip_id, samples, CAST(sample_rate * 1000 / 1000 AS INTEGER) AS size, CAST(sample_rate * 500 / 1000 AS INTEGER) AS hop
  FROM clips
),
starts AS (
  SELECT clip_id, samples, size, hop, unnest(range(0, CASE WHEN len(samples) >= size
      THEN (len(samples) - size) // hop + 1 ELSE 0 END)) AS k
  FROM w
)
SELECT clip_id, CAST(k AS INTEGER) AS window_index, CAST(k * hop AS INTEGER) AS start_sample,
  samples[k * hop + 1:k * hop + size] AS samples
FROM starts"""

SNAPSHOT_DIFF_SQL = f"""WITH {CORPUS},
v1 AS (SELECT clip_id, label FROM clips WHERE recorded_at < TIMESTAMPTZ '2026-03-21 00:00:00+00'),
v2 AS (
  SELECT m.clip_id, m.class_name AS label FROM merged m JOIN clips c USING (clip_id)
  WHERE c.recorded_at >= TIMESTAMPTZ '2026-03-06 00:00:00+00'
)
SELECT coalesce(v1.clip_id, v2.clip_id) AS clip_id,
  CASE WHEN v1.clip_id IS NULL THEN 'added' WHEN v2.clip_id IS NULL THEN 'removed'
       WHEN v1.label IS DISTINCT FROM v2.label THEN 'changed' ELSE 'same' END AS change,
  v1.label AS label_v1, v2.label AS label_v2
FROM v1 FULL JOIN v2 ON v1.clip_id = v2.clip_id"""

PACK_AUDIO_SQL = f"""WITH {CORPUS}
SELECT clip_id,
  unhex(array_to_string(list_transform(samples, lambda s: printf('%02x%02x', ((s + 65536) % 65536) % 256, ((s + 65536) % 65536) // 256)), '')) AS payload,
  CAST(2 * len(samples) AS INTEGER) AS n_bytes
FROM clips"""

TO_PCM16_SQL = f"""WITH {CORPUS}
SELECT clip_id, list_transform(samples, lambda s:
  CAST(trunc(CASE WHEN least(greatest(s / 16384.0, -1.0), 1.0) < 0 THEN least(greatest(s / 16384.0, -1.0), 1.0) * 32768
                  ELSE least(greatest(s / 16384.0, -1.0), 1.0) * 32767 END) AS SMALLINT)) AS pcm
FROM clips"""

# One-second windows (hop one second) of the valid clips, with class, split and frame count.
KEYWORD_DATASET_JOB_SQL = f"""WITH {CORPUS},
valid AS (
  SELECT c.clip_id, c.samples, c.sample_rate FROM clips c
  WHERE c.sample_rate = 16000 AND c.bit_depth = 16 AND c.channels = 1 AND len(c.samples) = c.sample_rate
    AND len(list_filter(c.samples, lambda s: s <> 0)) > 0
    AND len(list_filter(c.samples, lambda s: s = -32768 OR s = 32767)) <= 0.01 * len(c.samples)
),
windows AS (
  SELECT clip_id, unnest(range(0, (len(samples) - sample_rate) // sample_rate + 1)) AS k, sample_rate FROM valid
)
SELECT w.clip_id, CAST(w.k AS INTEGER) AS window_index, s.class_name, s.split,
  CAST(1 + (w.sample_rate - 320) // 160 AS INTEGER) AS n_frames
FROM windows w JOIN split s USING (clip_id)"""
