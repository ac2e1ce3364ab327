import numpy as np
from pyspark.sql import functions as F

from fleetlake.functions import nn
from fleetlake.operators import networks


def test_many_shards_learn_and_saved_networks_score_alike(spark, tmp_path):
    """Made-up points whose class is the larger of two values, over 20 shards merged in two levels."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(a), float(b)], int(b > a)) for i, (a, b) in enumerate(rng.random((2000, 2)))]
    data = spark.createDataFrame(rows, "id bigint, x array<double>, y int")
    spec = [("dense", 8), ("relu",), ("dense", 2)]
    net = networks.train_network(data, F.col("x"), F.col("y"), F.col("id"), spec, (2,), 12, 16, 0.02, rows_per_shard=100)
    assert net.history[-1]["accuracy"] > 0.95 and net.history[-1]["loss"] < net.history[0]["loss"]
    networks.save_network(spark, net, str(tmp_path / "net"))
    loaded = networks.load_network(spark, str(tmp_path / "net"))
    x = np.array([r[1] for r in rows[:50]], np.float32)
    assert np.array_equal(nn.predict_proba(net.spec, net.params, x), nn.predict_proba(loaded.spec, loaded.params, x))
