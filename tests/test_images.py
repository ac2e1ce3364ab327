"""Image jobs without a fixed SQL form, against brute-force NumPy results."""

import numpy as np

from fleetlake.operators import images as im
from fleetlake.plans import images as plans


def test_principal_components_match_numpy(spark, data_dir):
    rows = plans.normalized(spark, data_dir)
    comps, coords = im.project_features(rows)
    got = sorted((r.component, r.variance, r.share) for r in comps.collect())
    x = np.array([r["values"] for r in rows.select("values").collect()], dtype=np.float64)
    cov = np.cov(x - x.mean(axis=0), rowvar=False, bias=True)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    total = np.trace(cov)
    for (component, variance, share), want in zip(got, eig[:3]):
        assert abs(variance - want) <= 1e-6 * max(abs(want), 1e-12) + 1e-12
        assert abs(share - want / total) <= 1e-6
    assert coords.count() == x.shape[0]


def test_image_messages_round_trip(spark, data_dir):
    from pyspark.sql import functions as F

    frames = im.grey_28(plans.checked(spark, data_dir))
    msgs = im.encode_image_messages(frames)
    back = msgs.select("image_id", F.from_json("payload", "encoded_image array<int>").alias("j")).join(
        frames.select("image_id", "pixels"), "image_id"
    )
    for r in back.collect():
        assert list(r.j.encoded_image) == [p - 128 for p in r.pixels]
    assert msgs.count() == frames.count()
