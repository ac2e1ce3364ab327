"""Camera frames: validation, normalisation, reshaping, model input, sampling, image messages,
class structure and int8 calibration.

Pixel work runs as array expressions on each row (one image per row), so it needs no shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.common import copies_once, hash_bucket, is_json_object, payload_text
from fleetlake.functions.topics import topic_matches

SIDE = 28
INPUT_SIZE = SIDE * SIDE


def read_images(frames: DataFrame) -> DataFrame:
    """Distinct frames with a status: null_pixels, bad_length, bad_range or ok (in that order)."""
    px = F.col("pixels")
    n = F.size(px)
    status = (
        F.when(px.isNull(), "null_pixels")
        .when(n != F.col("height") * F.col("width") * F.col("channels"), "bad_length")
        .when(F.exists(px, lambda x: x.isNull() | (x < 0) | (x > 255)), "bad_range")
        .otherwise("ok")
    )
    return copies_once(frames).select(
        "*", F.when(px.isNotNull(), n).cast("int").alias("n_values"), status.alias("status")
    )


def grey_28(checked: DataFrame) -> DataFrame:
    """Valid 28x28 one-channel frames."""
    return checked.where(
        (F.col("status") == "ok") & (F.col("height") == SIDE) & (F.col("width") == SIDE) & (F.col("channels") == 1)
    )


def unit_pixels():
    """Pixel / 255 in [0, 1], same order."""
    return F.transform("pixels", lambda x: x.cast("double") / 255.0)


def normalize_images(frames: DataFrame) -> DataFrame:
    """Pixels of each frame scaled to [0, 1]."""
    return frames.select("image_id", unit_pixels().alias("values"))


def reshape_images(frames: DataFrame) -> DataFrame:
    """Flat 784 values as 28 rows of 28, row-major."""
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(SIDE - 1)),
        lambda r: F.transform(F.slice("pixels", r * SIDE + 1, SIDE), lambda x: x.cast("int")),
    )
    return frames.select("image_id", grid.alias("grid"))


def model_input_col(pixels="pixels", height="height", width="width", channels="channels"):
    """28x28 grey int8 model input of a frame of any size: luma grey for 3 channels (rounded
    half away from zero), nearest-neighbour resize, minus 128."""
    px, h, w, ch = F.col(pixels), F.col(height), F.col(width), F.col(channels)

    def value(k):
        r, c = F.floor(k / SIDE), k % SIDE
        sr, sc = F.floor(r * h / SIDE), F.floor(c * w / SIDE)
        idx = ((sr * w + sc) * ch).cast("int")
        luma = F.round(
            0.299 * F.element_at(px, idx + 1) + 0.587 * F.element_at(px, idx + 2) + 0.114 * F.element_at(px, idx + 3)
        )
        grey = F.when(ch == 3, luma).otherwise(F.element_at(px, idx + 1))
        return (grey - 128).cast("int")

    return F.transform(F.sequence(F.lit(0), F.lit(INPUT_SIZE - 1)), value)


def prepare_frames(checked: DataFrame) -> DataFrame:
    """Model input of every valid frame."""
    return checked.where(F.col("status") == "ok").select("image_id", model_input_col().alias("input"))


def sample_images(checked: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """A seeded uniform draw of ``n`` valid images without replacement (a distributed top-n of a
    hash of seed and id)."""
    valid = checked.where(F.col("status") == "ok").select("image_id")
    return valid.orderBy(hash_bucket(seed, F.col("image_id")), "image_id").limit(n)


IMAGE_JSON = "encoded_image array<bigint>"


def decode_image_messages(messages: DataFrame) -> DataFrame:
    """Image messages as 784 int8 values: malformed, bad_length, bad_range or ok."""
    m = copies_once(messages.where(topic_matches(F.col("topic"), "sensors/+/image")))
    text = payload_text(F.col("payload"))
    arr = F.from_json(text, IMAGE_JSON).getField("encoded_image")
    m = m.select("message_id", "device_id", F.when(is_json_object(text), arr).alias("_a"))
    integers = F.col("_a").isNotNull() & ~F.exists("_a", lambda x: x.isNull())
    status = (
        F.when(~integers, "malformed")
        .when(F.size("_a") != INPUT_SIZE, "bad_length")
        .when(F.exists("_a", lambda x: (x < -128) | (x > 127)), "bad_range")
        .otherwise("ok")
    )
    return m.select("message_id", "device_id", status.alias("status"), "_a").select(
        "message_id", "device_id", "status",
        F.when(F.col("status") == "ok", F.transform("_a", lambda x: x.cast("int"))).alias("pixels"),
    )


def encode_image_messages(frames: DataFrame) -> DataFrame:
    """{encoded_image: [pixel - 128, ...]} messages of valid 28x28 grey frames."""
    body = F.struct(F.transform("pixels", lambda x: (x - 128).cast("int")).alias("encoded_image"))
    return frames.select(
        "image_id",
        F.concat(F.lit("sensors/"), F.col("device_id"), F.lit("/image")).alias("topic"),
        F.to_json(body).alias("payload"),
    )


def class_centroids(labelled: DataFrame) -> DataFrame:
    """Mean vector of each label, summed as vectors: one row per label leaves each task."""
    means = labelled.groupBy("label").agg(Summarizer.mean(array_to_vector("values")).alias("_c"))
    return means.select("label", vector_to_array("_c").alias("centroid"))


def _distance(a, b):
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda s, x: s + x))


# Classes whose centroids may travel as literals (classes x 784 values) and be compared pairwise
# on the driver; class dictionaries hold ten image classes.
MAX_CLASSES = 256


def class_separability(labelled: DataFrame) -> DataFrame:
    """Per label: size, mean distance to its centroid, nearest other centroid, and the share of
    its images strictly closer to another class's centroid.

    Centroids (classes x dimensions values, checked against ``MAX_CLASSES``) are the only thing
    that reaches the driver; they return as a literal for the per-image distances.
    """
    if labelled.select("label").distinct().limit(MAX_CLASSES + 1).count() > MAX_CLASSES:
        raise ValueError("too many classes to hold their centroids")
    cents = class_centroids(labelled).collect()
    labels = [r["label"] for r in cents]
    lit_cents = {r["label"]: F.array(*[F.lit(float(v)) for v in r["centroid"]]) for r in cents}
    own = F.col("label")
    dists = F.array(*[F.struct(F.lit(l).alias("label"), _distance(F.col("values"), lit_cents[l]).alias("d")) for l in labels])
    rows = labelled.select("label", dists.alias("ds"))
    own_d = F.filter("ds", lambda s: s["label"] == own)[0]["d"]
    other_min = F.array_min(F.transform(F.filter("ds", lambda s: s["label"] != own), lambda s: s["d"]))
    per_image = rows.select("label", own_d.alias("own_d"), other_min.alias("other_d"))
    stats = per_image.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("own_d").alias("spread"),
        F.avg(F.coalesce((F.col("other_d") < F.col("own_d")).cast("double"), F.lit(0.0))).alias("stray_share"),
    )
    # Centroid-to-centroid distances: classes x classes values, computed on the driver's summary.
    import math

    nearest = []
    for a in cents:
        best = None
        for b in cents:
            if a["label"] == b["label"]:
                continue
            d = math.sqrt(sum((x - y) ** 2 for x, y in zip(a["centroid"], b["centroid"])))
            if best is None or d < best[1] or (d == best[1] and b["label"] < best[0]):
                best = (b["label"], d)
        nearest.append((a["label"], best[0] if best else None, best[1] if best else None))
    near_df = labelled.sparkSession.createDataFrame(nearest, "label int, nearest_class int, nearest_distance double")
    return stats.join(F.broadcast(near_df), "label").select(
        "label", "n", "spread", "nearest_class", "nearest_distance", "stray_share"
    )


def project_features(normalized: DataFrame, k: int = 3):
    """The top ``k`` principal components: (component, variance, share) with the variance as an
    eigenvalue of the population covariance, plus per-image coordinates."""
    vec = normalized.select("image_id", array_to_vector("values").alias("v"))
    model = PCA(k=k, inputCol="v", outputCol="coords").fit(vec)
    shares = [float(x) for x in model.explainedVariance.toArray()]
    # Total variance: the sum of per-position population variances, from one vector of sample variances.
    seen = vec.agg(Summarizer.variance(F.col("v")).alias("var"), F.count(F.lit(1)).alias("n")).first()
    total = float(seen["var"].toArray().sum()) * (seen["n"] - 1) / seen["n"]
    spark = normalized.sparkSession
    comps = spark.createDataFrame(
        [(i + 1, s * total, s) for i, s in enumerate(shares)], "component int, variance double, share double"
    )
    coords = model.transform(vec).select("image_id", vector_to_array("coords").alias("coords"))
    return comps, coords


def calibration_row(name: str, values_min, values_max):
    lo = F.least(values_min, F.lit(0.0))
    hi = F.greatest(values_max, F.lit(0.0))
    scale = F.when(hi == lo, F.lit(1.0)).otherwise((hi - lo) / 255.0)
    zp = F.least(F.greatest(F.round(F.lit(-128.0) - lo / scale), F.lit(-128.0)), F.lit(127.0)).cast("int")
    return F.struct(
        F.lit(name).alias("tensor"), lo.alias("min"), hi.alias("max"), scale.alias("scale"), zp.alias("zero_point")
    )


def quantize_col(values, scale: float, zero_point: int):
    """q = clamp(round(x / scale) + zero_point, -128, 127), half away from zero."""
    return F.transform(
        values,
        lambda x: F.least(F.greatest(F.round(x / F.lit(scale)) + F.lit(zero_point), F.lit(-128.0)), F.lit(127.0)).cast("int"),
    )


def dequantize_col(q, scale: float, zero_point: int):
    return F.transform(q, lambda v: (v - F.lit(zero_point)).cast("double") * F.lit(scale))


def quantize_images(normalized: DataFrame, scale: float, zero_point: int) -> DataFrame:
    q = quantize_col(F.col("values"), scale, zero_point)
    return normalized.select("image_id", q.alias("q")).select(
        "image_id", "q", dequantize_col(F.col("q"), scale, zero_point).alias("dequantized")
    )
