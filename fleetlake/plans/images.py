"""Jobs over camera frames and image messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import images as im
from fleetlake.session import run_dir
from fleetlake.sources.tables import read_distinct, read_table


def checked(spark: SparkSession, base: str, check: bool = False) -> DataFrame:
    return im.read_images(read_table(spark, base, "image_frames", check=check))


def normalized(spark: SparkSession, base: str, labelled_only: bool = False) -> DataFrame:
    frames = im.grey_28(checked(spark, base))
    if labelled_only:
        frames = frames.where(F.col("label").isNotNull())
    return im.normalize_images(frames).join(frames.select("image_id", "label"), "image_id")


def run_read_images(spark: SparkSession, base: str) -> DataFrame:
    """Validate frames; quarantine the bad ones."""
    rows = checked(spark, base, check=True)
    out = run_dir(spark, "read_images")
    rows.write.mode("overwrite").parquet(out + "/frames")
    rows = spark.read.parquet(out + "/frames")
    rows.where("status <> 'ok'").write.mode("overwrite").parquet(out + "/quarantine")
    return rows.select("image_id", "device_id", "height", "width", "channels", "n_values", "status")


def run_normalize_images(spark: SparkSession, base: str) -> DataFrame:
    """Valid 28x28 grey frames scaled into [0, 1]."""
    return im.normalize_images(im.grey_28(checked(spark, base)))


def run_reshape_images(spark: SparkSession, base: str) -> DataFrame:
    """Valid 28x28 grey frames as 28 rows of 28 values."""
    return im.reshape_images(im.grey_28(checked(spark, base)))


def run_prepare_frames(spark: SparkSession, base: str) -> DataFrame:
    """Valid frames of any size as the 28x28 grey int8 model input."""
    return im.prepare_frames(checked(spark, base))


def run_sample_images(spark: SparkSession, base: str, n: int = 10, seed: int = 42) -> DataFrame:
    """A seeded uniform draw of n valid images for spot checks."""
    return im.sample_images(checked(spark, base), n, seed)


def run_decode_image_messages(spark: SparkSession, base: str) -> DataFrame:
    """Decode image messages; quarantine the bad ones."""
    rows = im.decode_image_messages(read_table(spark, base, "sensor_messages"))
    out = run_dir(spark, "decode_image_messages")
    rows.write.mode("overwrite").parquet(out + "/decoded")
    rows = spark.read.parquet(out + "/decoded")
    rows.where("status <> 'ok'").write.mode("overwrite").parquet(out + "/quarantine")
    return rows


def run_encode_image_messages(spark: SparkSession, base: str) -> DataFrame:
    """Valid 28x28 grey frames as image messages of 784 int8 values."""
    return im.encode_image_messages(im.grey_28(checked(spark, base)))


def run_class_separability(spark: SparkSession, base: str) -> DataFrame:
    """Spread, nearest class and stray share of each image class, from class centroids."""
    return im.class_separability(normalized(spark, base, labelled_only=True))


def run_project_features(spark: SparkSession, base: str) -> DataFrame:
    """Principal components of normalised images; writes per-image 3-D coordinates."""
    comps, coords = im.project_features(normalized(spark, base))
    coords.write.mode("overwrite").parquet(run_dir(spark, "project_features") + "/coordinates")
    return comps


def calibration(spark: SparkSession, base: str) -> DataFrame:
    img = run_normalize_images(spark, base).agg(
        F.min(F.array_min("values")).alias("lo"), F.max(F.array_max("values")).alias("hi")
    )
    clips = read_distinct(spark, base, "audio_clips").agg(
        F.min(F.array_min("samples")).alias("lo"), F.max(F.array_max("samples")).alias("hi")
    )
    image_row = img.select(im.calibration_row("image_input", F.col("lo"), F.col("hi")).alias("r"))
    audio_row = clips.select(
        im.calibration_row("audio_input", F.col("lo") / 32768.0, F.col("hi") / 32768.0).alias("r")
    )
    return image_row.unionByName(audio_row).select("r.*")


def run_calibrate_ranges(spark: SparkSession, base: str) -> DataFrame:
    """Value ranges of the image and audio model inputs with their int8 scale and zero point."""
    return calibration(spark, base)


def run_quantize_images(spark: SparkSession, base: str) -> DataFrame:
    """Normalised images quantised to int8 with the calibrated range, and back."""
    row = calibration(spark, base).where("tensor = 'image_input'").first()
    return im.quantize_images(run_normalize_images(spark, base), row["scale"], row["zero_point"])


# Reference SQL (DuckDB) of the image queries; the tests run it beside the Spark jobs.
CHECKED = """
frames AS (SELECT DISTINCT ON (image_id) * FROM image_frames ORDER BY image_id),
checked AS (
  SELECT *, CAST(len(pixels) AS INTEGER) AS n_values,
    CASE WHEN pixels IS NULL THEN 'null_pixels'
         WHEN len(pixels) <> height * width * channels THEN 'bad_length'
         WHEN len(list_filter(pixels, lambda v: v IS NULL OR v < 0 OR v > 255)) > 0 THEN 'bad_range'
         ELSE 'ok' END AS status
  FROM frames
),
grey AS (SELECT * FROM checked WHERE status = 'ok' AND height = 28 AND width = 28 AND channels = 1),
norm AS (SELECT image_id, list_transform(pixels, lambda v: v / 255.0) AS vals FROM grey)
"""

READ_IMAGES_SQL = f"WITH {CHECKED} SELECT image_id, device_id, height, width, channels, n_values, status FROM checked"

NORMALIZE_IMAGES_SQL = f'WITH {CHECKED} SELECT image_id, vals AS "values" FROM norm'

RESHAPE_IMAGES_SQL = f"""WITH {CHECKED}
SELECT image_id, list_transform(range(28), lambda r: list_transform(pixels[r * 28 + 1:(r + 1) * 28], lambda v: CAST(v AS INTEGER))) AS grid
FROM grey"""

PREPARE_FRAMES_SQL = f"""WITH {CHECKED}
SELECT image_id, list_transform(range(784), lambda k:
  CAST(CASE WHEN channels = 1
            THEN pixels[(floor((k // 28) * height / 28) * width + floor((k % 28) * width / 28))::BIGINT + 1]
            ELSE round(0.299 * pixels[((floor((k // 28) * height / 28) * width + floor((k % 28) * width / 28)) * 3)::BIGINT + 1]
                     + 0.587 * pixels[((floor((k // 28) * height / 28) * width + floor((k % 28) * width / 28)) * 3)::BIGINT + 2]
                     + 0.114 * pixels[((floor((k // 28) * height / 28) * width + floor((k % 28) * width / 28)) * 3)::BIGINT + 3])
       END AS INTEGER) - 128) AS input
FROM checked WHERE status = 'ok'"""

DECODE_IMAGE_MESSAGES_SQL = r"""WITH
msgs AS (
  SELECT DISTINCT ON (message_id) * FROM sensor_messages
  WHERE regexp_full_match(topic, 'sensors/[^/]*/image') ORDER BY message_id
),
txt AS (SELECT *, regexp_replace(try(decode(payload)), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS body FROM msgs),
js AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS jb FROM txt),
arr AS (
  SELECT *, CASE WHEN json_type(jb) = 'OBJECT' AND json_type(jb, '$.encoded_image') = 'ARRAY'
                 THEN json_extract(jb, '$.encoded_image') END AS ja
  FROM js
),
typed AS (
  SELECT *, CASE WHEN ja IS NOT NULL
    AND len(list_filter(list_transform(json_extract(ja, '$[*]'), lambda x: json_type(x)),
                        lambda t: t NOT IN ('BIGINT', 'UBIGINT'))) = 0
    THEN CAST(ja AS HUGEINT[]) END AS vals
  FROM arr
),
st AS (
  SELECT *, CASE WHEN vals IS NULL THEN 'malformed' WHEN len(vals) <> 784 THEN 'bad_length'
                 WHEN len(list_filter(vals, lambda v: v < -128 OR v > 127)) > 0 THEN 'bad_range' ELSE 'ok' END AS status
  FROM typed
)
SELECT message_id, device_id, status,
  CASE WHEN status = 'ok' THEN CAST(vals AS INTEGER[]) END AS pixels
FROM st"""

CALIBRATION = """
audio AS (SELECT DISTINCT ON (clip_id) * FROM audio_clips ORDER BY clip_id),
ranges AS (
  SELECT 'image_input' AS tensor, min(list_min(vals)) AS lo, max(list_max(vals)) AS hi FROM norm
  UNION ALL
  SELECT 'audio_input', min(list_min(samples)) / 32768.0, max(list_max(samples)) / 32768.0 FROM audio
),
widened AS (SELECT tensor, least(coalesce(lo, 0.0), 0.0) AS mn, greatest(coalesce(hi, 0.0), 0.0) AS mx FROM ranges),
calib AS (
  SELECT tensor, mn, mx, CASE WHEN mx = mn THEN 1.0 ELSE (mx - mn) / 255.0 END AS scale FROM widened
),
calibrated AS (
  SELECT tensor, mn AS min, mx AS max, scale,
    CAST(least(greatest(round(-128 - mn / scale), -128), 127) AS INTEGER) AS zero_point
  FROM calib
)
"""

CALIBRATE_RANGES_SQL = f"WITH {CHECKED}, {CALIBRATION} SELECT * FROM calibrated"

QUANTIZE_IMAGES_SQL = f"""WITH {CHECKED}, {CALIBRATION},
c AS (SELECT scale, zero_point FROM calibrated WHERE tensor = 'image_input'),
q AS (
  SELECT image_id, list_transform(vals, lambda x: CAST(least(greatest(round(x / c.scale) + c.zero_point, -128), 127) AS INTEGER)) AS q,
    c.scale AS scale, c.zero_point AS zp
  FROM norm, c
)
SELECT image_id, q, list_transform(q, lambda v: (v - zp) * scale) AS dequantized FROM q"""

SAMPLE_IMAGES_SQL = f"""WITH {CHECKED}
SELECT image_id FROM checked WHERE status = 'ok'
ORDER BY CAST(('0x' || substr(md5('42:' || CAST(image_id AS VARCHAR)), 1, 8)) AS BIGINT), image_id LIMIT 10"""

CLASS_SEPARABILITY_SQL = f"""WITH {CHECKED},
labelled AS (SELECT g.image_id, g.label, n.vals FROM grey g JOIN norm n USING (image_id) WHERE g.label IS NOT NULL),
pos AS (SELECT label, i, avg(vals[i + 1]) AS m FROM (SELECT label, vals, unnest(range(784)) AS i FROM labelled) GROUP BY label, i),
cent AS (SELECT label, list(m ORDER BY i) AS c FROM pos GROUP BY label),
d AS (
  SELECT l.image_id, l.label, c.label AS cl,
    sqrt(list_sum(list_transform(range(784), lambda i: (l.vals[i + 1] - c.c[i + 1]) * (l.vals[i + 1] - c.c[i + 1])))) AS dist
  FROM labelled l, cent c
),
per_image AS (
  SELECT image_id, label, max(CASE WHEN cl = label THEN dist END) AS own,
    min(CASE WHEN cl <> label THEN dist END) AS other
  FROM d GROUP BY image_id, label
),
stats AS (
  SELECT label, count(*) AS n, avg(own) AS spread,
    avg(CASE WHEN other < own THEN 1.0 ELSE 0.0 END) AS stray_share
  FROM per_image GROUP BY label
),
cc AS (
  SELECT a.label, b.label AS other_label,
    sqrt(list_sum(list_transform(range(784), lambda i: (a.c[i + 1] - b.c[i + 1]) * (a.c[i + 1] - b.c[i + 1])))) AS dist
  FROM cent a JOIN cent b ON a.label <> b.label
),
near AS (SELECT label, arg_min(other_label, (dist, other_label)) AS nearest_class, min(dist) AS nearest_distance FROM cc GROUP BY label)
SELECT s.label, CAST(s.n AS BIGINT) AS n, s.spread, near.nearest_class, near.nearest_distance, s.stray_share
FROM stats s LEFT JOIN near USING (label)"""
