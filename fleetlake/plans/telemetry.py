"""Jobs over the landed message log: the telemetry decision loop and its parts.

Each ``run_*`` function takes a session and the folder holding the landed tables and returns a
DataFrame. Whole jobs also write their tables under ``fleetlake.session.run_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import ordered, telemetry as tm
from fleetlake.session import run_dir
from fleetlake.sources.tables import read_table


def parsed(spark: SparkSession, base: str, check: bool = False) -> DataFrame:
    return tm.parse_telemetry(read_table(spark, base, "sensor_messages", check=check))


def deduped(spark: SparkSession, base: str) -> DataFrame:
    return tm.dedupe_deliveries(parsed(spark, base))


def valid_readings(spark: SparkSession, base: str) -> DataFrame:
    return tm.drop_invalid_readings(deduped(spark, base))


def run_parse_telemetry(spark: SparkSession, base: str) -> DataFrame:
    """Parse telemetry, writing ok rows to a telemetry table and the rest to a quarantine."""
    out = run_dir(spark, "parse_telemetry")
    rows = parsed(spark, base, check=True)
    rows.write.mode("overwrite").parquet(out + "/all")
    rows = spark.read.parquet(out + "/all")
    rows.where("status = 'ok'").write.mode("overwrite").parquet(out + "/telemetry")
    rows.where("status <> 'ok'").write.mode("overwrite").parquet(out + "/quarantine")
    return rows


def run_dedupe_deliveries(spark: SparkSession, base: str) -> DataFrame:
    """Parsed telemetry with redeliveries and copies removed."""
    return deduped(spark, base)


def run_drop_invalid_readings(spark: SparkSession, base: str) -> DataFrame:
    """Telemetry whose temperature and humidity are both real numbers."""
    return valid_readings(spark, base)


def run_threshold_commands(spark: SparkSession, base: str) -> DataFrame:
    """An ON or OFF command per valid reading by the fixed temperature limit."""
    return tm.threshold_commands(valid_readings(spark, base)).select(
        "message_id", "device_id", "event_time", "temperature", "command"
    )


def run_with_fahrenheit(spark: SparkSession, base: str) -> DataFrame:
    """Each valid temperature in Celsius and Fahrenheit."""
    return tm.with_fahrenheit(valid_readings(spark, base))


def run_encode_telemetry_messages(spark: SparkSession, base: str) -> DataFrame:
    """Valid readings as flat JSON telemetry messages."""
    return tm.encode_telemetry_messages(valid_readings(spark, base))


def run_assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """The 12-slot feature vector a device scores, live readings over default slots."""
    return tm.assemble_features(valid_readings(spark, base))


def run_throttle_readings(spark: SparkSession, base: str, interval_seconds: float = 3.0) -> DataFrame:
    """Throttled readings per device. The candidates are written once to the job's folder, as
    the throttle reads them in several passes."""
    out = run_dir(spark, "throttle_readings")
    deduped(spark, base).where(F.col("status").isin("ok", "nan")).write.mode("overwrite").parquet(out + "/candidates")

    def keep(counts: DataFrame) -> DataFrame:
        counts.write.parquet(out + "/busy_hours")
        return spark.read.schema(counts.schema).parquet(out + "/busy_hours")

    return tm.throttle_readings(spark.read.parquet(out + "/candidates"), interval_seconds, keep=keep)


def device_alarm_summary(commands: DataFrame, bucket_seconds: int = ordered.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per device: readings, ON commands, activations (ON after a non-ON or first) and final state."""
    s = ordered.run_start_summary(
        commands, "device_id", "event_time", ["event_time", "seq", "message_id"], "command", "ON", bucket_seconds
    )
    return s.select(
        "device_id",
        F.col("rows").cast("bigint").alias("readings"),
        F.col("hits").cast("bigint").alias("on_commands"),
        F.col("starts").cast("bigint").alias("activations"),
        F.col("last_value").alias("final_state"),
    )


def run_alarm_state_job(spark: SparkSession, base: str) -> DataFrame:
    """Which devices ran hot, how often their alarm switched on, and their final state.

    Writes the quarantine (rejected messages with their status), the per-reading command log and
    the per-device state table; returns the state table.
    """
    out = run_dir(spark, "alarm_state_job")
    rows = parsed(spark, base, check=True)
    rows.write.mode("overwrite").parquet(out + "/parsed")
    rows = spark.read.parquet(out + "/parsed")
    rows.where("status <> 'ok'").write.mode("overwrite").parquet(out + "/quarantine")
    commands = tm.command_log(tm.drop_invalid_readings(tm.dedupe_deliveries(rows)))
    commands.write.mode("overwrite").parquet(out + "/commands")
    device_alarm_summary(spark.read.parquet(out + "/commands")).write.mode("overwrite").parquet(out + "/device_state")
    return spark.read.parquet(out + "/device_state")


def run_device_state_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge the per-reading alarm commands into the device state table one UTC day at a time.

    Days of ``received_at`` are merged in order; the first day is then merged a second time, as
    a replayed batch would be, which leaves the table unchanged. Returns the final table.
    """
    from fleetlake.operators.device_state import DeviceStateTable

    out = run_dir(spark, "device_state_upsert")
    commands = tm.command_log(valid_readings(spark, base)).withColumn(
        "day", F.floor(F.unix_seconds("received_at") / 86400).cast("bigint")
    )
    commands.write.mode("overwrite").partitionBy("day").parquet(out + "/commands")
    commands = spark.read.parquet(out + "/commands")
    # Batches are UTC days, numbered from the epoch; only the day numbers reach the driver.
    days = sorted(r["day"] for r in commands.select("day").distinct().collect())
    table = DeviceStateTable(spark, out + "/device_state")
    for day in days + days[:1]:
        table.merge(str(day), commands.where(F.col("day") == day))
    return table.current()


# Reference SQL (DuckDB) of the telemetry queries over the landed ``sensor_messages`` table; the
# tests run it beside the Spark jobs. ``PARSED`` parses and validates telemetry messages and
# ``DEDUPED`` keeps the earliest delivery of each device's seq.
PARSED = r"""
msgs AS (
  SELECT DISTINCT ON (message_id) * FROM sensor_messages
  WHERE regexp_full_match(topic, '(esp32/data|sensors/[^/]*/telemetry)') ORDER BY message_id
),
txt AS (SELECT *, regexp_replace(try(decode(payload)), '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS body FROM msgs),
js0 AS (SELECT *, coalesce(json_valid(body), false) AS valid_json FROM txt),
js AS (
  SELECT *, CASE WHEN valid_json THEN body END AS jb FROM js0
),
js2 AS (SELECT *, coalesce(json_type(jb) = 'OBJECT', false) AS obj FROM js),
vals AS (
  SELECT *,
    CASE WHEN obj AND json_type(jb, '$.temperature') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(jb, '$.temperature') AS DOUBLE) END AS t,
    CASE WHEN obj AND json_type(jb, '$.humidity') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(jb, '$.humidity') AS DOUBLE) END AS h,
    CASE WHEN obj AND json_type(jb, '$.timestamp') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract(jb, '$.timestamp') AS DOUBLE) END AS stamp,
    CASE WHEN obj AND json_type(jb, '$.device_id') = 'VARCHAR'
         THEN json_extract_string(jb, '$.device_id') END AS payload_device
  FROM js2
),
st AS (
  SELECT *,
    CASE WHEN NOT obj THEN 'malformed'
         WHEN t IS NULL OR h IS NULL THEN 'incomplete'
         WHEN isnan(t) OR isnan(h) THEN 'nan'
         ELSE 'ok' END AS status
  FROM vals
),
parsed AS (
  SELECT message_id, topic, coalesce(payload_device, device_id) AS device_id, seq,
    CASE WHEN stamp IS NOT NULL AND NOT isnan(stamp) AND NOT isinf(stamp)
         THEN make_timestamp(CAST(round(stamp * 1000000) AS BIGINT)) ELSE timezone('UTC', ts) END AS event_time,
    timezone('UTC', received_at) AS received_at,
    CASE WHEN status IN ('ok', 'nan') THEN t END AS temperature,
    CASE WHEN status IN ('ok', 'nan') THEN h END AS humidity,
    status
  FROM st
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, seq ORDER BY received_at, message_id) AS rn
    FROM parsed WHERE device_id IS NOT NULL AND seq IS NOT NULL
  ) WHERE rn = 1
  UNION ALL
  SELECT * FROM parsed WHERE device_id IS NULL OR seq IS NULL
),
valid AS (
  SELECT message_id, device_id, seq, event_time, received_at, temperature, humidity FROM deduped
  WHERE status IN ('ok', 'nan') AND temperature IS NOT NULL AND NOT isnan(temperature)
    AND humidity IS NOT NULL AND NOT isnan(humidity)
),
commands AS (
  SELECT *, CASE WHEN temperature > 30.0 THEN 'ON' ELSE 'OFF' END AS command FROM valid
)
"""

PARSE_TELEMETRY_SQL = f"WITH {PARSED} SELECT * FROM parsed"

DEDUPE_DELIVERIES_SQL = f"WITH {PARSED} SELECT * FROM deduped"

DROP_INVALID_READINGS_SQL = f"WITH {PARSED} SELECT * FROM valid"

THRESHOLD_COMMANDS_SQL = f"WITH {PARSED} SELECT message_id, device_id, event_time, temperature, command FROM commands"

WITH_FAHRENHEIT_SQL = f"""WITH {PARSED}
SELECT message_id, temperature AS temperature_c, temperature * 1.8 + 32 AS temperature_f FROM valid"""

ALARM_STATE_JOB_SQL = f"""WITH {PARSED},
ordered AS (
  SELECT *, lag(command) OVER (PARTITION BY device_id ORDER BY event_time, seq, message_id) AS prev
  FROM commands WHERE device_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT device_id, CAST(count(*) AS BIGINT) AS readings,
  CAST(count_if(command = 'ON') AS BIGINT) AS on_commands,
  CAST(count_if(command = 'ON' AND (prev IS NULL OR prev <> 'ON')) AS BIGINT) AS activations,
  arg_max(command, (event_time, seq, message_id)) AS final_state
FROM ordered GROUP BY device_id"""

DEVICE_STATE_UPSERT_SQL = f"""WITH {PARSED}
SELECT device_id, arg_max(command, (event_time, seq, message_id)) AS state,
  arg_max(event_time, (event_time, seq, message_id)) AS last_event_time,
  CAST(count(*) AS BIGINT) AS readings, CAST(count_if(command = 'ON') AS BIGINT) AS on_commands
FROM commands WHERE device_id IS NOT NULL AND event_time IS NOT NULL GROUP BY device_id"""

MESSAGE_INGEST_STREAM_SQL = f"WITH {PARSED} SELECT * EXCLUDE (status) FROM deduped WHERE status = 'ok'"

# Throttling as a recursive walk: each candidate row points to the first row more than the
# interval (3 s) after it, and the kept rows are the chain from the first row after epoch 0 + 3 s.
THROTTLE_READINGS_SQL = f"""WITH RECURSIVE {PARSED},
cand AS (
  SELECT message_id, device_id, seq, event_time, temperature, humidity, epoch_us(event_time) AS t
  FROM deduped WHERE status IN ('ok', 'nan') AND device_id IS NOT NULL AND event_time IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY t, seq, message_id) AS rn,
    count(*) OVER (PARTITION BY device_id) AS n,
    1 + count(*) OVER (PARTITION BY device_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 3000000 FOLLOWING) AS nxt
  FROM cand
),
firsts AS (SELECT device_id, 1 + count_if(t <= 3000000) AS rn, max(n) AS n FROM ranked GROUP BY device_id),
chain AS (
  SELECT device_id, rn FROM firsts WHERE rn <= n
  UNION ALL
  SELECT r.device_id, r.nxt FROM chain c JOIN ranked r ON r.device_id = c.device_id AND r.rn = c.rn WHERE r.nxt <= r.n
)
SELECT r.message_id, r.device_id, r.event_time, r.temperature, r.humidity
FROM chain c JOIN ranked r ON r.device_id = c.device_id AND r.rn = c.rn"""

# Slots 2 to 11 of the device's feature vector: the defaults it scores with.
ASSEMBLE_FEATURES_SQL = f"""WITH {PARSED}
SELECT message_id, device_id,
  [temperature, humidity, 0.0, 400.0, 12306.0, 18520.0, 939.735, 0.0, 0.0, 0.0, 0.0, 0.0]::DOUBLE[] AS features
FROM valid"""


def run_publish_commands(spark: SparkSession, base: str) -> DataFrame:
    """Alarm commands as control messages, written partitioned by topic for devices to read.

    Tasks take ranges of topics, so that most topics are one file, and a busy device's is cut into several.
    """
    out = run_dir(spark, "publish_commands")
    messages = tm.publish_commands(tm.command_log(valid_readings(spark, base)))
    ranges = messages.repartitionByRange("topic", "message_id")
    ranges.write.mode("overwrite").partitionBy("topic").parquet(out + "/control")
    return spark.read.schema(messages.schema).parquet(out + "/control").select("message_id", "topic", "device_id", "event_time", "seq", "payload")

PUBLISH_COMMANDS_SQL = f"""WITH {PARSED}
SELECT message_id, 'sensors/' || device_id || '/control' AS topic, device_id, event_time, seq, command AS payload
FROM commands WHERE device_id IS NOT NULL AND event_time IS NOT NULL"""
