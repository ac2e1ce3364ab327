"""Merging of landed message files. All messages are made up."""

import datetime as dt
import random

import pytest

from fleetlake.plans.message_store import MessageStore
from fleetlake.sources import files
from fleetlake.sources.schemas import SENSOR_MESSAGES

START = dt.datetime(2026, 3, 1, 22, tzinfo=dt.timezone.utc)


def _messages(first, count, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(first, first + count):
        time = START + dt.timedelta(minutes=7 * i)
        payload = rng.choice([b"", b'{"temperature":1}', b"\xff\xfe", b"x" * 40])
        rows.append((i, "sensors/d/telemetry", rng.choice(["d", None]), rng.choice([i, None]), None, time, 0, payload))
    return rows


def _view(rows):
    return sorted((r[0], bytes(r[-1]), r[1:-1]) for r in map(tuple, rows))


def _read(spark, root):
    return _view(MessageStore(spark, root).messages().collect())


def _expected(spark, rows):
    return _view(spark.createDataFrame(rows, SENSOR_MESSAGES).collect())


def _report(store):
    return {str(r.day): tuple(r)[1:] for r in store.compact().collect()}


def test_days_are_merged_and_late_batches_taken_in(spark, tmp_path):
    root, rows, late = str(tmp_path / "store"), _messages(0, 600), _messages(600, 30)
    store = MessageStore(spark, root, file_bytes=2000)
    store.land(spark.createDataFrame(rows + rows[::3], SENSOR_MESSAGES))
    assert _read(spark, root) == _expected(spark, rows)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else small files are joined
    report = _report(store)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    for day, (messages, payload_bytes, before, after) in report.items():
        of_day = [r for r in rows if str(r[5].date()) == day]
        assert messages == len(of_day) and payload_bytes == sum(len(r[-1]) for r in of_day)
        assert before == len({r[5].hour for r in of_day}) and after <= 1 + payload_bytes // 2000
    assert len(report) == len({r[5].date() for r in rows}) and max(r[3] for r in report.values()) > 1
    assert store.tables.read("merged").count() == len(rows) and not store.tables.unused()
    again = _report(MessageStore(spark, root, file_bytes=2000))
    assert again == {day: (*r[:2], r[3], r[3]) for day, r in report.items()}
    store = MessageStore(spark, root)
    store.land(spark.createDataFrame(late + rows[:50], SENSOR_MESSAGES))  # a merged day gets old and new messages
    store.compact()
    assert store.tables.read("merged").count() == len(rows) + len(late)
    assert _read(spark, root) == _expected(spark, rows + late)


@pytest.mark.parametrize("stop", range(5))
def test_a_run_that_stops_anywhere_can_be_repeated(spark, tmp_path, monkeypatch, stop):
    """The run fails at its n-th step on storage: a listing of written files, a manifest, a removal."""
    root, rows = str(tmp_path / "store"), _messages(0, 300)
    MessageStore(spark, root).land(spark.createDataFrame(rows + rows[::2], SENSOR_MESSAGES))
    steps = []

    def stopping(step):
        def run(*args):
            steps.append(step)
            if len(steps) == stop + 1:
                raise RuntimeError("stopped")
            return step(*args)

        return run

    with monkeypatch.context() as patch:
        for name in ("list_files", "write_version", "remove_written"):
            patch.setattr(files, name, stopping(getattr(files, name)))
        store = MessageStore(spark, root)
        store.tables._made = {e.folder for e in store.tables.entries()}
        with pytest.raises(RuntimeError, match="stopped"):
            store.compact()
    assert _read(spark, root) == _expected(spark, rows)
    MessageStore(spark, root).compact()
    store = MessageStore(spark, root)
    assert store.tables.read("merged").count() == len(rows) and not store.tables.parts("landed")
    assert _read(spark, root) == _expected(spark, rows)


def test_an_empty_store(spark, tmp_path):
    store = MessageStore(spark, str(tmp_path / "store"))
    assert store.compact().count() == 0 and store.messages().count() == 0
    store.land(spark.createDataFrame([], SENSOR_MESSAGES))
    assert store.compact().count() == 0
