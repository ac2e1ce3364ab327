"""Weekly contests of alarm models on made-up readings, whose label follows the temperature."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.plans.alarm import distinct_readings
from fleetlake.plans.promotion import ModelPromotion, labelled_weeks, run_model_promotion_job, week_start
from fleetlake.sources.schemas import SENSOR_READINGS

MONDAY = dt.datetime(2026, 3, 2)


def _readings(start, hot_means, n=60, first_id=0, label=None):
    """``n`` readings in the week after ``start``; the hot ones have the label ``hot_means``."""
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        alarm = label if label is not None else hot_means if hot else 1 - hot_means
        values = [40.0 + i % 7 if hot else 20.0 + i % 7, None, float("nan")] + [float(i % 5)] * 9
        rows.append((first_id + i, "d", start + dt.timedelta(hours=2 * i), *values, alarm))
    return rows


def _weeks(*weeks):
    return [row for number, week in enumerate(weeks) for row in _readings(MONDAY + dt.timedelta(7 * number), first_id=1000 * number, **week)]


def _write(spark, rows, folder):
    spark.createDataFrame(rows, SENSOR_READINGS).write.parquet(f"{folder}/sensor_readings.parquet")
    return str(folder)


def test_only_a_better_model_is_promoted(spark, tmp_path):
    rows = _weeks({"hot_means": 1}, {"hot_means": 1}, {"hot_means": 1})
    unlabelled = [(*rows[0][:2], dt.datetime(2026, 2, 1), *rows[0][3:-1], None)]
    sunday = [(9001, "d", MONDAY - dt.timedelta(microseconds=1), *rows[0][3:])]
    result = run_model_promotion_job(spark, _write(spark, rows + rows[:9] + unlabelled + sunday, tmp_path))
    found = [tuple(r) for r in result.orderBy("week_start").select(
        "week_start", "train_rows", "test_rows", "champion_accuracy", "promoted").collect()]
    assert found[0] == (MONDAY, 1, 60, None, True)
    # The first champion knew one label; the next week's model knows both.
    assert found[1] == (MONDAY + dt.timedelta(7), 61, 60, pytest.approx(1 / 3), True)
    assert found[2] == (MONDAY + dt.timedelta(14), 121, 60, 1.0, False)


@pytest.mark.parametrize("label", [0, 1])
def test_one_label_is_always_predicted(spark, tmp_path, label):
    rows = _weeks({"hot_means": 1, "label": label}, {"hot_means": 1})
    result = run_model_promotion_job(spark, _write(spark, rows, tmp_path)).first()
    assert result.candidate_accuracy == pytest.approx(1 / 3 if label else 2 / 3)


def test_a_later_run_meets_the_saved_champion(spark, tmp_path):
    rows = _weeks({"hot_means": 1}, {"hot_means": 1}, {"hot_means": 0})
    weeks = labelled_weeks(spark.createDataFrame(rows, SENSOR_READINGS))
    first, second = sorted(r.week for r in weeks.select("week").distinct().collect())[:2]
    assert ModelPromotion(spark, str(tmp_path)).judge(weeks.where(weeks.week <= second)).count() == 1
    later = ModelPromotion(spark, str(tmp_path))
    assert later.champion(second) is None and later.champion(second + 1) is not None
    log = {r.week: r for r in later.judge(weeks).collect()}
    assert len(log) == 2 and log[second + 1].champion_accuracy == 0.0 and not log[second + 1].promoted
    assert later.judge(weeks).count() == 2


def test_one_week_or_none_has_no_contest(spark, tmp_path):
    assert run_model_promotion_job(spark, _write(spark, _weeks({"hot_means": 1}), tmp_path / "one")).count() == 0
    assert run_model_promotion_job(spark, _write(spark, [], tmp_path / "none")).count() == 0


def test_models_beat_the_commoner_label(spark, large_dir):
    readings = labelled_weeks(distinct_readings(spark, large_dir)).groupBy("week").agg(F.avg("alarm").alias("alarms"))
    alarms = {r.start: r.alarms for r in readings.select(week_start(F.col("week")).alias("start"), "alarms").collect()}
    weeks = [r for r in run_model_promotion_job(spark, large_dir).collect() if min(r.train_rows, r.test_rows) >= 1000]
    assert len(weeks) >= 2
    for r in weeks:
        commoner = max(alarms[r.week_start], 1 - alarms[r.week_start])
        assert r.candidate_accuracy >= commoner + 0.05
