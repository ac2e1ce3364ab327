"""Jobs over the history of devices: daily health, overheating incidents and voice requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import history as hs
from fleetlake.operators.messages import normalize_commands
from fleetlake.operators.telemetry import command_log
from fleetlake.plans import audio_streams, messages, telemetry
from fleetlake.sources.tables import read_table


def run_device_health_job(spark: SparkSession, base: str) -> DataFrame:
    """Daily health of every device: traffic, errors, unusable readings and the longest silence."""
    return hs.device_health(read_table(spark, base, "sensor_messages"))


def run_alarm_incidents_job(spark: SparkSession, base: str) -> DataFrame:
    """Every overheating incident: how long, how hot, and when the device was told."""
    commands = command_log(telemetry.valid_readings(spark, base))
    return hs.alarm_incidents(commands, normalize_commands(read_table(spark, base, "control_replies")))


def run_voice_request_job(spark: SparkSession, base: str) -> DataFrame:
    """The audio behind each wake word, assembled into one request for recognition elsewhere."""
    return hs.voice_requests(read_table(spark, base, "voice_frames"), read_table(spark, base, "voice_detections"))


DEVICE_HEALTH_JOB_SQL = f"""WITH {telemetry.PARSED},
m AS (SELECT DISTINCT ON (message_id) message_id, topic, device_id, timezone('UTC', received_at) AS t
      FROM sensor_messages WHERE device_id IS NOT NULL),
s AS (SELECT m.*, epoch_us(t) - lag(epoch_us(t)) OVER (PARTITION BY device_id ORDER BY t, message_id) AS gap FROM m)
SELECT s.device_id, CAST(s.t AS DATE) AS day, count(*) AS messages,
  count(*) FILTER (regexp_full_match(s.topic, 'sensors/[^/]*/error')) AS errors,
  count(*) FILTER (p.status <> 'ok') AS rejected, max(gap) / 1e6 AS longest_silence_s
FROM s LEFT JOIN parsed p USING (message_id) GROUP BY 1, 2"""

ALARM_INCIDENTS_JOB_SQL = f"""WITH {telemetry.PARSED},
{messages.COMMANDS.replace('commands AS', 'answers AS')},
c AS (SELECT *, row_number() OVER w AS n, lag(command) OVER w AS last FROM commands
      WHERE device_id IS NOT NULL AND event_time IS NOT NULL
      WINDOW w AS (PARTITION BY device_id ORDER BY event_time, seq NULLS FIRST, message_id)),
r AS (SELECT *, sum(CASE WHEN command = 'ON' AND last IS DISTINCT FROM 'ON' THEN 1 ELSE 0 END)
        OVER (PARTITION BY device_id ORDER BY n) AS run FROM c),
i AS (SELECT device_id, run, arg_min(message_id, n) AS incident_id, min(event_time) AS started_at,
        count(*) AS readings, max(temperature) AS peak_temperature FROM r WHERE command = 'ON' GROUP BY 1, 2),
e AS (SELECT device_id, run, event_time AS ended_at FROM r WHERE command = 'OFF' AND last = 'ON')
SELECT incident_id, i.device_id, started_at, ended_at, readings, peak_temperature,
  (SELECT min(sent_at) FROM answers a WHERE a.command = 'ON' AND a.device_id = i.device_id AND a.sent_at >= started_at AND (ended_at IS NULL OR a.sent_at < ended_at)) AS notified_at
FROM i LEFT JOIN e USING (device_id, run)"""

VOICE_REQUEST_JOB_SQL = f"""WITH {audio_streams.FRAMES.replace('audio_frames', 'voice_frames')},
w AS (SELECT DISTINCT detection_id, stream_id, timezone('UTC', ts) AS ts FROM voice_detections
      WHERE scores[1] >= CAST(0.7 AS FLOAT) AND NOT isnan(scores[1])
        AND len(list_filter(scores, lambda x: x > scores[1] AND NOT isnan(x))) = 0),
g AS (SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY stream_id ORDER BY ts, detection_id) + INTERVAL 10 SECOND
        THEN 0 ELSE 1 END AS new FROM w),
k AS (SELECT *, sum(new) OVER (PARTITION BY stream_id ORDER BY ts, detection_id) AS no FROM g),
q AS (SELECT stream_id, no, min(ts) AS wake_at, max(ts) + INTERVAL 10 SECOND AS until_at, count(*) AS wake_words FROM k GROUP BY 1, 2),
rates AS (SELECT stream_id, arg_min(CAST(json_extract(jb, '$.sample_rate') AS INTEGER), seq) AS rate FROM routed
  WHERE route = 'config' AND json_type(jb, '$.sample_rate') IN ('UBIGINT', 'BIGINT')
    AND CAST(json_extract(jb, '$.sample_rate') AS BIGINT) BETWEEN 8000 AND 96000 GROUP BY 1),
a AS (SELECT DISTINCT ON (stream_id, seq) stream_id, seq, timezone('UTC', received_at) AS t, samples FROM unpacked
      ORDER BY stream_id, seq, frame_id)
SELECT q.stream_id, wake_at, until_at, wake_words, coalesce(any_value(rate), 16000) AS sample_rate, count(*) AS frames,
  flatten(list(samples ORDER BY seq)) AS samples
FROM q JOIN a ON a.stream_id = q.stream_id AND t BETWEEN wake_at AND until_at
LEFT JOIN rates ON rates.stream_id = q.stream_id GROUP BY 1, 2, 3, 4"""
