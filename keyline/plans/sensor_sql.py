"""Reference SQL (DuckDB dialect) for the sensor jobs, used by the tests.

Each constant is a complete query over the landed ``sensor_feed`` table,
written independently of the Spark plans: plain windows over whole keys,
which is fine at test scale.  Timestamps are returned as UTC ``TIMESTAMP``.
"""

WS = r"[ \t\n\x0B\f\r]"

READINGS = rf"""
WITH msgs AS (
  SELECT "partition", "offset", arrival_ts, line, count(*) AS copies
  FROM sensor_feed GROUP BY "partition", "offset", arrival_ts, line
),
fields AS (
  SELECT *, CASE WHEN line IS NULL THEN NULL
                 WHEN line = '' THEN ['']
                 WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fs
  FROM msgs
),
trimmed AS (
  SELECT *, fs[1] AS sensor_id,
         regexp_replace(fs[2], '^{WS}+|{WS}+$', '', 'g') AS t2,
         regexp_replace(fs[3], '^{WS}+|{WS}+$', '', 'g') AS t3
  FROM fields
),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(t2, '[+-]?[0-9]+') THEN TRY_CAST(t2 AS BIGINT) END AS event_ms,
    CASE WHEN regexp_full_match(t3, '([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)')
         THEN TRY_CAST(t3 AS DOUBLE) END AS value
  FROM trimmed
),
classified AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null_line'
                 WHEN len(fs) < 3 THEN 'too_few_fields'
                 WHEN event_ms IS NULL THEN 'bad_timestamp'
                 WHEN value IS NULL THEN 'bad_value' END AS reason
  FROM typed
),
readings AS (
  SELECT "partition", "offset", arrival_ts, sensor_id, event_ms, value,
         epoch_us(arrival_ts) AS arrival_us
  FROM classified WHERE reason IS NULL
)"""

# Global arrival order and lateness classes (15 s windows, 2 s delay, 60 s lateness).
CLASSES = READINGS + r""",
seen AS (
  SELECT *, max(event_ms) OVER (ORDER BY arrival_ts, "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m,
         event_ms - (((event_ms % 15000) + 15000) % 15000) AS ws_ms
  FROM readings
),
classes AS (
  SELECT *, CASE WHEN m IS NULL OR m < ws_ms + 15000 + 2000 THEN 'on_time'
                 WHEN m < ws_ms + 15000 + 2000 + 60000 THEN 'allowed'
                 ELSE 'late' END AS class
  FROM seen
)"""

ORDER = '"arrival_ts", "partition", "offset"'

SENSOR_FEED_INGEST = READINGS + """
SELECT "partition", "offset", arrival_ts, sensor_id, event_ms, value FROM readings"""

SENSOR_FEED_REJECTS = READINGS + """
SELECT "partition", "offset", arrival_ts, line, reason FROM classified WHERE reason IS NOT NULL"""

LINE_LENGTHS = READINGS + """
SELECT "partition", "offset", length(line)::INTEGER AS length FROM msgs WHERE line IS NOT NULL"""

EXPLODE_FIELDS = READINGS + """
SELECT "partition", "offset", (i - 1)::INTEGER AS pos, fs[i] AS field
FROM fields, LATERAL (SELECT unnest(range(1, len(fs) + 1)) AS i)
WHERE line IS NOT NULL"""

FILTER_PREFIX = READINGS + """
SELECT "partition", "offset", line FROM msgs WHERE starts_with(line, 'sensor_1')"""

ROUTE_THRESHOLD = READINGS + """
SELECT "partition", "offset", sensor_id, event_ms, value,
       CASE WHEN value > 36.5 AND NOT isnan(value) THEN 'high' ELSE 'low' END AS route
FROM readings"""

SPLIT_THRESHOLD = READINGS + """
SELECT "partition", "offset", sensor_id, event_ms, value,
       CASE WHEN value > 36.5 AND NOT isnan(value) THEN 'main' ELSE 'side' END AS output
FROM readings"""

PROJECT_VALUES = READINGS + """
SELECT "partition", "offset", sensor_id AS id, value FROM readings
WHERE value > 36.5 AND NOT isnan(value)"""

MERGE_STATUS = READINGS + """
SELECT "partition", "offset", sensor_id AS id, value,
       CASE WHEN value > 36.5 AND NOT isnan(value) THEN 'high temp warn' ELSE 'normal' END AS status
FROM readings"""

KEY_LENGTHS = READINGS + """
SELECT "partition", "offset", length(sensor_id)::INTEGER AS length FROM readings"""

RUNNING_COUNT = READINGS + f"""
SELECT "partition", "offset", sensor_id,
       row_number() OVER (PARTITION BY sensor_id ORDER BY {ORDER}) AS n
FROM readings"""

RUNNING_TOTAL = READINGS + f"""
SELECT "partition", "offset",
       row_number() OVER (ORDER BY {ORDER}) AS n,
       row_number() OVER (PARTITION BY "partition" ORDER BY {ORDER}) AS shard_n
FROM readings"""

RUNNING_MAX_BY = READINGS + f""",
clean AS (SELECT * FROM readings WHERE NOT isnan(value)),
marked AS (
  SELECT *, value > coalesce(max(value) OVER (PARTITION BY sensor_id ORDER BY {ORDER}
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '-inf'::DOUBLE) AS is_record
  FROM clean
)
SELECT "partition", "offset", sensor_id,
  last_value(CASE WHEN is_record THEN event_ms END IGNORE NULLS)
    OVER (PARTITION BY sensor_id ORDER BY {ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_ms,
  max(value) OVER (PARTITION BY sensor_id ORDER BY {ORDER}
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM marked"""

RUNNING_REDUCE = READINGS + f"""
SELECT "partition", "offset", sensor_id, event_ms,
       max(value) OVER (PARTITION BY sensor_id ORDER BY {ORDER}
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS value
FROM readings WHERE NOT isnan(value)"""

KEY_HISTORY = READINGS + f"""
SELECT "partition", "offset", sensor_id,
       coalesce(list(value) OVER (PARTITION BY sensor_id ORDER BY {ORDER}
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []::DOUBLE[]) AS history
FROM readings"""

KEYED_STATE_JOB = READINGS + f"""
SELECT "partition", "offset", sensor_id,
       row_number() OVER (PARTITION BY sensor_id ORDER BY {ORDER}) AS n,
       coalesce(list(value) OVER (PARTITION BY sensor_id ORDER BY {ORDER}
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), []::DOUBLE[]) AS history
FROM readings"""

KEY_MAP = READINGS + f""",
changes AS (
  SELECT sensor_id, lpad(((((event_ms // 3600000) % 24) + 24) % 24)::VARCHAR, 2, '0') AS entry,
         isnan(value) OR value < 0 AS is_remove, value,
         row_number() OVER (PARTITION BY sensor_id,
             lpad(((((event_ms // 3600000) % 24) + 24) % 24)::VARCHAR, 2, '0')
             ORDER BY arrival_ts DESC, "partition" DESC, "offset" DESC) AS back
  FROM readings
)
SELECT sensor_id, entry, value FROM changes WHERE back = 1 AND NOT is_remove"""

COUNT_WINDOW_AVG = READINGS + f""",
w AS (
  SELECT "partition", "offset", sensor_id,
         row_number() OVER (PARTITION BY sensor_id ORDER BY {ORDER}) AS n,
         avg(value) OVER (PARTITION BY sensor_id ORDER BY {ORDER}
                          ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg
  FROM readings
)
SELECT * FROM w WHERE n % 2 = 0"""

COUNT_WINDOW_SIZE = READINGS + f""",
w AS (
  SELECT "partition", "offset", sensor_id,
         row_number() OVER (PARTITION BY sensor_id ORDER BY {ORDER}) AS n
  FROM readings
)
SELECT "partition", "offset", sensor_id, n, least(n, 10) AS size FROM w WHERE n % 3 = 0"""

JUMP_ALARM = READINGS + f""",
w AS (
  SELECT *, lag(value) OVER (PARTITION BY sensor_id ORDER BY {ORDER}) AS prev_value
  FROM readings
)
SELECT "partition", "offset", sensor_id, prev_value, value FROM w
WHERE prev_value IS NOT NULL AND NOT isnan(abs(prev_value - value))
  AND abs(prev_value - value) >= 10.0"""

DELAYED_EVENTS = READINGS + """
SELECT DISTINCT sensor_id, make_timestamp(arrival_us + 5000000) AS fire_time FROM readings"""

TUMBLING_COUNT = READINGS + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
       count(*) AS n
FROM (SELECT *, arrival_us - (arrival_us % 15000000) AS ws FROM readings)
GROUP BY sensor_id, ws"""

WINDOW_APPLY = READINGS + """
SELECT sensor_id, (ws + 15000000) // 1000 AS window_end_ms, count(*) AS n
FROM (SELECT *, arrival_us - (arrival_us % 15000000) AS ws FROM readings)
GROUP BY sensor_id, ws"""

TUMBLING_SUM = READINGS + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 15000000) AS window_end,
       arg_min(event_ms, struct_pack(a := arrival_ts, p := "partition", o := "offset")) AS event_ms,
       sum(value) AS value_sum
FROM (SELECT *, arrival_us - (arrival_us % 15000000) AS ws FROM readings WHERE NOT isnan(value))
GROUP BY sensor_id, ws"""

SLIDING_COUNT = READINGS + """
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 60000000) AS window_end,
       count(*) AS n
FROM (SELECT sensor_id, arrival_us - (arrival_us % 10000000) - k * 10000000 AS ws
      FROM readings, range(0, 6) t(k))
GROUP BY sensor_id, ws"""

WITH_EVENT_TIME = CLASSES + """
SELECT "partition", "offset", sensor_id, make_timestamp(event_ms * 1000) AS event_time,
       m - 2001 AS watermark_ms
FROM classes"""

LATENESS_CLASSES = CLASSES + """
SELECT "partition", "offset", sensor_id, make_timestamp(ws_ms * 1000) AS window_start, class
FROM classes"""

EVENT_TIME_COUNT = CLASSES + """
SELECT sensor_id, make_timestamp(ws_ms * 1000) AS window_start,
       make_timestamp((ws_ms + 15000) * 1000) AS window_end, count(*) AS n
FROM classes WHERE m IS NULL OR m < ws_ms + 15000 + 2000
GROUP BY sensor_id, ws_ms"""

TUMBLING_MIN_BY = CLASSES + """,
best AS (
  SELECT sensor_id, ws_ms,
         min(struct_pack(v := value, a := arrival_ts, p := "partition", o := "offset", e := event_ms)) AS b
  FROM classes WHERE class = 'on_time' AND NOT isnan(value)
  GROUP BY sensor_id, ws_ms
)
SELECT sensor_id, make_timestamp(ws_ms * 1000) AS window_start,
       b.p AS "partition", b.o AS "offset", b.e AS event_ms, b.v AS value
FROM best"""

WINDOW_REVISIONS = CLASSES + f""",
kept AS (
  SELECT *, struct_pack(v := value, a := arrival_ts, p := "partition", o := "offset", e := event_ms) AS rec
  FROM classes WHERE class <> 'late' AND NOT isnan(value)
),
ordered AS (
  SELECT *,
    min(rec) OVER (PARTITION BY sensor_id, ws_ms ORDER BY class <> 'on_time', {ORDER}
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best,
    count(*) FILTER (WHERE class = 'on_time') OVER (PARTITION BY sensor_id, ws_ms) AS n_on,
    row_number() OVER (PARTITION BY sensor_id, ws_ms ORDER BY class <> 'on_time', {ORDER}) AS pos
  FROM kept
),
firings AS (
  SELECT sensor_id, ws_ms, 1 AS revision, best FROM ordered WHERE class = 'on_time' AND pos = n_on
  UNION ALL
  SELECT sensor_id, ws_ms, (CASE WHEN n_on > 0 THEN 1 ELSE 0 END + pos - n_on) AS revision, best
  FROM ordered WHERE class = 'allowed'
)
SELECT sensor_id, make_timestamp(ws_ms * 1000) AS window_start, revision::INTEGER AS revision,
       best.p AS "partition", best.o AS "offset", best.e AS event_ms, best.v AS value
FROM firings"""

LATE_ROWS = CLASSES + """
SELECT "partition", "offset", arrival_ts, sensor_id, event_ms, value FROM classes WHERE class = 'late'"""

LATE_DATA_REPORT = CLASSES + """
SELECT make_timestamp(arrival_us - (arrival_us % 3600000000)) AS hour_start,
       count(*) FILTER (WHERE class = 'on_time') AS on_time,
       count(*) FILTER (WHERE class = 'allowed') AS allowed,
       count(*) FILTER (WHERE class = 'late') AS late
FROM classes GROUP BY 1"""

SENSOR_HOURLY_SUMMARY = READINGS + """
SELECT sensor_id, make_timestamp((event_ms - (((event_ms % 3600000) + 3600000) % 3600000)) * 1000) AS hour_start,
       count(*) AS n, count(*) FILTER (WHERE value > 36.5 AND NOT isnan(value)) AS n_high,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       avg(value) FILTER (WHERE NOT isnan(value)) AS avg_value
FROM readings GROUP BY 1, 2"""

TOP_SENSORS_BY_VOLUME = READINGS + """,
counts AS (SELECT sensor_id, count(*) AS n FROM readings GROUP BY sensor_id)
SELECT (row_number() OVER (ORDER BY n DESC, sensor_id))::INTEGER AS rank, sensor_id, n,
       n / (SELECT sum(n) FROM counts) AS share
FROM counts ORDER BY n DESC, sensor_id LIMIT 20"""

FEED_QUALITY_REPORT = READINGS + """
SELECT make_timestamp(epoch_us(arrival_ts) - (epoch_us(arrival_ts) % 3600000000)) AS hour_start,
       sum(copies) AS "rows", sum(copies - 1) AS redelivered,
       count(*) FILTER (WHERE reason IS NULL) AS valid,
       count(*) FILTER (WHERE reason = 'null_line') AS null_line,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp,
       count(*) FILTER (WHERE reason = 'bad_value') AS bad_value
FROM classified GROUP BY 1"""

SENSOR_JDBC_UPSERT = READINGS + """
SELECT sensor_id AS id, arg_max(value, struct_pack(a := arrival_ts, p := "partition", o := "offset")) AS val
FROM readings GROUP BY sensor_id"""

READINGS_BY_DAY_WRITE = READINGS + """
SELECT "partition", "offset", sensor_id, event_ms, value,
       make_date(1970, 1, 1) + (event_ms // 86400000)::INTEGER AS day
FROM readings"""

PARTITION_BY_KEY = READINGS + """
SELECT "partition", "offset", sensor_id, event_ms, value FROM readings"""

GAP_ALARM = READINGS + """,
next AS (
  SELECT sensor_id, arrival_us, coalesce(lead(arrival_us) OVER (PARTITION BY sensor_id ORDER BY arrival_us), max(arrival_us) OVER ()) AS until
  FROM (SELECT DISTINCT sensor_id, arrival_us FROM readings)
)
SELECT sensor_id, make_timestamp(arrival_us) AS last_seen, make_timestamp(arrival_us + 21600000000) AS alarm_time
FROM next WHERE until - arrival_us > 21600000000"""

HIGH_TEMP_EPISODES = READINGS + """,
measured AS (
  SELECT *, value > 36.5 AND NOT isnan(value) AS high,
         row_number() OVER w AS place, lead(event_ms) OVER w AS next_ms
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY event_ms, arrival_ts, "partition", "offset")
),
runs AS (
  SELECT *, place - row_number() OVER (PARTITION BY sensor_id ORDER BY place) AS run FROM measured WHERE high
)
SELECT arg_min("partition", place) AS "partition", arg_min("offset", place) AS "offset", sensor_id, min(event_ms) AS start_ms, max(event_ms) AS end_ms,
       count(*) AS n, max(value) AS peak, max_by(struct_pack(x := next_ms), place).x AS cleared_ms
FROM runs GROUP BY sensor_id, run"""

EVENT_DISORDER_REPORT = READINGS + """,
seen AS (
  SELECT arrival_ts::TIMESTAMP::DATE AS day, greatest(0, coalesce(max(event_ms) OVER (
    ORDER BY arrival_ts, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - event_ms, 0)) AS lag
  FROM readings
)
SELECT day, count(*) AS n, count(*) FILTER (WHERE lag > 2000) AS beyond_delay, quantile_disc(lag, 0.5)::DOUBLE AS p50_ms,
       quantile_disc(lag, 0.9)::DOUBLE AS p90_ms, quantile_disc(lag, 0.99)::DOUBLE AS p99_ms, max(lag)::DOUBLE AS max_ms
FROM seen GROUP BY day"""

SENSOR_ANOMALIES = READINGS + """,
timed AS (SELECT *, (((event_ms % 86400000) + 86400000) % 86400000) // 21600000 AS quarter FROM readings WHERE NOT isnan(value)),
usual AS (SELECT sensor_id, quarter, quantile_disc(value, 0.5) AS usual FROM timed GROUP BY sensor_id, quarter)
SELECT "partition", "offset", sensor_id, event_ms, value, usual
FROM timed JOIN usual USING (sensor_id, quarter) WHERE abs(value - usual) >= 10"""

SENSOR_DAILY_REFRESH = READINGS + """,
own AS (
  SELECT arrival_ts::TIMESTAMP::DATE AS run_day, sensor_id, DATE '1970-01-01' + (event_ms // 86400000)::INTEGER AS day, count(*) AS added,
         min(value) FILTER (WHERE NOT isnan(value)) AS low, max(value) FILTER (WHERE NOT isnan(value)) AS top
  FROM readings WHERE event_ms BETWEEN 0 AND 253402300799999 GROUP BY ALL
)
SELECT run_day, sensor_id, day, added, sum(added) OVER w AS n, min(low) OVER w AS min_value, max(top) OVER w AS max_value
FROM own WINDOW w AS (PARTITION BY sensor_id, day ORDER BY run_day)"""
