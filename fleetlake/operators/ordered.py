"""Order-dependent per-key computations that stay parallel when one key is hot.

A device's rows are never gathered into one task. Rows are split into (key, time bucket) groups,
the order-dependent step runs inside each group with a window, and only one small summary row per
group crosses bucket boundaries. A key that holds a third of all rows is therefore spread over as
many tasks as it has buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.common import time_bucket

DEFAULT_BUCKET_SECONDS = 3600


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def run_start_summary(
    df: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[str],
    value: str,
    target: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Per key: rows, rows equal to ``target``, runs of ``target`` started, and the last value.

    A run starts at a row equal to ``target`` whose predecessor (in ``order``) is not, or that
    is the key's first row. ``order`` must start with ``time_col`` and be a total order.
    """
    b = "_bucket"
    rows = df.withColumn(b, time_bucket(F.col(time_col), bucket_seconds))
    in_bucket = Window.partitionBy(key, b).orderBy(*_cols(order))
    rows = rows.withColumn("_prev", F.lag(value).over(in_bucket))
    is_target = F.col(value) == target
    order_key = F.struct(*_cols(order))
    buckets = rows.groupBy(key, b).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(is_target).alias("_hits"),
        F.count_if(is_target & F.col("_prev").isNotNull() & (F.col("_prev") != target)).alias("_inner"),
        F.min_by(F.col(value), order_key).alias("_first"),
        F.max_by(F.col(value), order_key).alias("_last"),
        F.max(order_key).alias("_last_order"),
    )
    across = Window.partitionBy(key).orderBy(b)
    buckets = buckets.withColumn("_before", F.lag("_last").over(across)).withColumn(
        "_starts",
        F.col("_inner")
        + F.when(
            (F.col("_first") == target) & (F.col("_before").isNull() | (F.col("_before") != target)), 1
        ).otherwise(0),
    )
    return buckets.groupBy(key).agg(
        F.sum("_n").alias("rows"),
        F.sum("_hits").alias("hits"),
        F.sum("_starts").alias("starts"),
        F.max_by("_last", "_last_order").alias("last_value"),
        F.max("_last_order").alias("last_order"),
    )


def latest_non_null(
    df: DataFrame,
    key: str,
    time_col: str,
    order: Sequence[str],
    value: str,
    out: str,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the latest non-null ``value`` among this and earlier rows of the key."""
    b = "_bucket"
    rows = df.withColumn(b, time_bucket(F.col(time_col), bucket_seconds))
    upto = Window.partitionBy(key, b).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in_bucket", F.last(value, ignorenulls=True).over(upto))
    order_key = F.struct(*_cols(order))
    last_in_bucket = rows.groupBy(key, b).agg(
        F.max(F.when(F.col(value).isNotNull(), F.struct(order_key.alias("o"), F.col(value).alias("v")))).alias("_l")
    ).select(key, b, F.col("_l.v").alias("_bucket_last"))
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_bucket.select(
        key, b, F.last("_bucket_last", ignorenulls=True).over(earlier).alias("_carry")
    )
    return (
        rows.join(carry, [key, b], "left")
        .withColumn(out, F.coalesce(F.col("_in_bucket"), F.col("_carry")))
        .drop(b, "_in_bucket", "_carry")
    )


def latest_before(
    probes: DataFrame,
    anchors: DataFrame,
    key: str,
    probe_time: str,
    anchor_time: str,
    anchor_id: str,
    horizon_seconds: float,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    anchor_first: bool = True,
    probe_id: str | None = None,
) -> DataFrame:
    """As-of join: each probe row gets the latest anchor of its key at or before its time.

    Only anchors at most ``horizon_seconds`` earlier are looked for; a probe whose latest anchor
    is older gets nulls, as does a probe whose latest anchor in range is not the latest overall.
    Anchors are copied into the following bucket when their horizon reaches it, so every probe
    finds its candidates inside its own (key, bucket) group. Adds ``_anchor_id`` and
    ``_anchor_time``. At equal times anchors sort before probes when ``anchor_first``; equal
    anchor times are broken by ``anchor_id``.
    """
    if horizon_seconds > bucket_seconds:
        raise ValueError("the bucket must be at least as long as the horizon")
    b = "_bucket"
    a = anchors.select(
        F.col(key), F.col(anchor_time).alias("_t"), F.col(anchor_id).alias("_aid")
    ).withColumn(b, time_bucket(F.col("_t"), bucket_seconds))
    reach = time_bucket(F.col("_t") + F.make_dt_interval(secs=F.lit(float(horizon_seconds))), bucket_seconds)
    a = a.withColumn(
        b, F.explode(F.array_distinct(F.array(F.col(b), reach)))
    ).withColumn("_kind", F.lit(0 if anchor_first else 1))
    p = probes.withColumn("_t", F.col(probe_time)).withColumn(b, time_bucket(F.col("_t"), bucket_seconds))
    p = p.withColumn("_kind", F.lit(1 if anchor_first else 0)).withColumn("_aid", F.lit(None).cast(a.schema["_aid"].dataType))
    tie = [F.col(probe_id)] if probe_id else []
    merged = p.unionByName(a, allowMissingColumns=True)
    w = Window.partitionBy(key, b).orderBy(F.col("_t"), F.col("_kind"), F.col("_aid"), *tie).rowsBetween(
        Window.unboundedPreceding, 0
    )
    anchor_struct = F.when(F.col("_kind") == (0 if anchor_first else 1), F.struct(F.col("_t").alias("t"), F.col("_aid").alias("id")))
    merged = merged.withColumn("_last_anchor", F.last(anchor_struct, ignorenulls=True).over(w))
    in_range = F.col("_last_anchor.t") >= F.col("_t") - F.make_dt_interval(secs=F.lit(float(horizon_seconds)))
    return (
        merged.where(F.col("_kind") == (1 if anchor_first else 0))
        .withColumn("_anchor_id", F.when(in_range, F.col("_last_anchor.id")))
        .withColumn("_anchor_time", F.when(in_range, F.col("_last_anchor.t")))
        .drop(b, "_t", "_kind", "_aid", "_last_anchor")
    )


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    out: str,
    block: Column,
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the key in ``order`` (null for the first).

    ``block`` must be non-decreasing in ``order`` within a key (a time bucket or a block of a
    counter). The previous row is found inside the (key, block) group, or for a group's first
    row as the last row of the nearest earlier non-empty block.
    """
    b = "_block"
    rows = df.withColumn(b, block)
    in_block = Window.partitionBy(key, b).orderBy(*_cols(order))
    rows = rows.withColumn("_prev_in", F.lag(value).over(in_block))
    order_key = F.struct(*_cols(order))
    ends = rows.groupBy(key, b).agg(F.max_by(F.col(value), order_key).alias("_block_last"))
    before = Window.partitionBy(key).orderBy(b)
    carry = ends.select(key, b, F.lag("_block_last").over(before).alias("_carry"))
    first = F.row_number().over(in_block) == 1
    return (
        rows.withColumn("_first", first)
        .join(carry, [key, b], "left")
        .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev_in")))
        .drop(b, "_prev_in", "_carry", "_first")
    )


def prefix_sum(df: DataFrame, key: str, order: Sequence[str], value: str, out: str, block: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows strictly before this one.

    A two-level scan: running sums inside (key, block) groups plus the totals of earlier blocks.
    """
    b = "_block"
    rows = df.withColumn(b, block)
    upto = Window.partitionBy(key, b).orderBy(*_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in", F.coalesce(F.sum(value).over(upto), F.lit(0)))
    totals = rows.groupBy(key, b).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(key, b, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_carry"))
    return (
        rows.join(carry, [key, b], "left")
        .withColumn(out, (F.col("_in") + F.col("_carry")).cast("bigint"))
        .drop(b, "_in", "_carry")
    )
