"""Reference SQL (DuckDB dialect) for the counter, tag, text, log and student jobs.

Written independently of the Spark plans and used by the tests.  Timestamps
are returned as UTC ``TIMESTAMP``; JSON bodies are compared as parsed JSON.
"""

WS = r"[ \t\n\x0B\f\r]"
DECIMAL = r"([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)"


def _split(col: str, sep: str) -> str:
    """Split at every separator, dropping trailing empty pieces."""
    return (f"CASE WHEN {col} IS NULL THEN NULL WHEN {col} = '' THEN [''] "
            f"WHEN regexp_replace({col}, '{sep}+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({col}, '{sep}+$', ''), '{sep}') END")


COUNTERS = rf"""
WITH c AS (
  SELECT "partition", "offset", produced_at, value, substr(value, 1, 2) AS code,
         regexp_replace(substr(value, 3), '^{WS}+|{WS}+$', '', 'g') AS rest
  FROM counter_feed
),
t AS (
  SELECT *, CASE WHEN regexp_full_match(rest, '[+-]?[0-9]+') THEN TRY_CAST(rest AS INTEGER) END AS n FROM c
),
k AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN length(value) < 3 THEN 'too_short'
                 WHEN n IS NULL THEN 'bad_number' END AS reason FROM t
)"""

COUNTER_FEED_INGEST = COUNTERS + """
SELECT "partition", "offset", produced_at, code, n FROM k WHERE reason IS NULL"""

COUNTER_FEED_REJECTS = COUNTERS + """
SELECT "partition", "offset", value, reason FROM k WHERE reason IS NOT NULL"""

COUNTER_ALARM = COUNTERS + """
SELECT "partition", "offset", 'alarm: ' || code || n::VARCHAR AS message
FROM k WHERE reason IS NULL AND n % 1000 = 0"""

COUNTER_CODE_TOTALS = COUNTERS + """
SELECT code, count(*) AS n, count(*) FILTER (WHERE n % 1000 = 0) AS alarms, max(n) AS max_n
FROM k WHERE reason IS NULL GROUP BY code"""

TAGS = rf"""
WITH f AS (SELECT *, {_split('line', ',')} AS fs FROM tag_feed),
t AS (
  SELECT *, regexp_replace(fs[1], '^{WS}+|{WS}+$', '', 'g') AS t1, fs[2] AS name,
         regexp_replace(fs[3], '^{WS}+|{WS}+$', '', 'g') AS t3
  FROM f
),
ty AS (
  SELECT *, CASE WHEN regexp_full_match(t1, '[+-]?[0-9]+') THEN TRY_CAST(t1 AS BIGINT) END AS tag_s,
            CASE WHEN regexp_full_match(t3, '{DECIMAL}') THEN TRY_CAST(t3 AS DOUBLE) END AS value
  FROM t
),
k AS (
  SELECT *, CASE WHEN line IS NULL OR len(fs) < 3 THEN 'too_few_fields' WHEN tag_s IS NULL THEN 'bad_time'
                 WHEN value IS NULL THEN 'bad_value' END AS reason FROM ty
),
samples AS (SELECT recv_id, received_at, tag_s, name, value FROM k WHERE reason IS NULL)"""

TAG_FEED_INGEST = TAGS + """
SELECT * FROM samples"""

TAG_FEED_REJECTS = TAGS + """
SELECT recv_id, received_at, line, reason FROM k WHERE reason IS NOT NULL"""

WITH_TAG_TIME = TAGS + """
SELECT recv_id, name, tag_s * 1000 AS event_ms,
       max(tag_s * 1000) OVER (ORDER BY recv_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1001
         AS watermark_ms
FROM samples WHERE tag_s BETWEEN -9223372036854775 AND 9223372036854775"""

TAG_CURRENT_VALUES = TAGS + """,
best AS (SELECT name, max(struct_pack(t := tag_s, r := recv_id, v := value)) AS b, count(*) AS n
         FROM samples GROUP BY name)
SELECT name, b.t AS tag_s, b.v AS value, n FROM best"""

TAG_HOURLY_STATS = TAGS + """
SELECT name, make_timestamp((tag_s - tag_s % 3600) * 1000000) AS hour_start, count(*) AS n,
       min(value) FILTER (WHERE NOT isnan(value)) AS min_value,
       max(value) FILTER (WHERE NOT isnan(value)) AS max_value,
       avg(value) FILTER (WHERE NOT isnan(value)) AS avg_value
FROM samples WHERE tag_s BETWEEN 0 AND 253402300799 GROUP BY 1, 2"""

TAG_HOURLY_MEAN = TAGS + """,
counted AS (SELECT name, tag_s, arg_max(value, recv_id) AS value FROM samples WHERE tag_s BETWEEN 0 AND 253402300799 GROUP BY name, tag_s),
spans AS (SELECT *, least(lead(tag_s) OVER (PARTITION BY name ORDER BY tag_s), tag_s + 21600) AS until,
                 lead(tag_s) OVER (PARTITION BY name ORDER BY tag_s) AS next_s FROM counted),
hours AS (SELECT *, unnest(range(tag_s // 3600, (until - 1) // 3600 + 1)) AS h FROM spans WHERE next_s IS NOT NULL AND NOT isnan(value)),
parts AS (SELECT *, least(until, (h + 1) * 3600) - greatest(tag_s, h * 3600) AS seconds FROM hours)
SELECT name, make_timestamp(h * 3600000000) AS hour_start, sum(seconds)::BIGINT AS held_s, sum(value * seconds) / sum(seconds) AS mean
FROM parts GROUP BY name, h"""

# Steps from each kept sample to the next one that has moved far enough.
TAG_HISTORY_COMPRESS = TAGS.replace("WITH f AS", "WITH RECURSIVE f AS", 1) + """,
placed AS (SELECT recv_id, name, tag_s, value, row_number() OVER (PARTITION BY name ORDER BY tag_s, recv_id, value) AS place FROM samples),
kept AS (
  SELECT name, place, value FROM placed WHERE place = 1
  UNION ALL
  SELECT k.name, min(p.place), arg_min(p.value, p.place) FROM kept k JOIN placed p ON p.name = k.name AND p.place > k.place
    AND (isnan(p.value) <> isnan(k.value) OR (NOT isnan(p.value) AND abs(p.value - k.value) >= 1))
  GROUP BY k.name
)
SELECT recv_id, name, tag_s, p.value,
       coalesce(lead(place) OVER (PARTITION BY name ORDER BY place), (SELECT count(*) + 1 FROM placed a WHERE a.name = p.name)) - place - 1 AS skipped
FROM kept k JOIN placed p USING (name, place)"""

TAG_SNAPSHOT = TAGS + r""",
req AS (
  SELECT request_id, requested_at,
         unnest(list_distinct(list_filter(string_split(regexp_extract(body, '(?s)tagname=(.*)$', 1), ','),
                                          lambda x: x <> ''))) AS name
  FROM tag_requests WHERE contains(body, 'tagname=')
),
hits AS (
  SELECT r.request_id, r.name, max(struct_pack(t := s.tag_s, i := s.recv_id, v := s.value)) AS b
  FROM req r LEFT JOIN samples s ON s.name = r.name AND s.received_at <= r.requested_at
  GROUP BY r.request_id, r.name
)
SELECT request_id, name, b.t IS NOT NULL AS found, b.t AS tag_s, b.v AS value FROM hits"""

WORDS = rf"""
WITH w AS (
  SELECT path, line_no, {_split('line', ' ')} AS ws FROM text_lines
),
words AS (
  SELECT path, line_no, (i - 1)::INTEGER AS pos, ws[i] AS word
  FROM w, LATERAL (SELECT unnest(range(1, len(ws) + 1)) AS i)
)"""

TOKENIZE = WORDS + """
SELECT path, line_no, pos, word FROM words"""

TEXT_WORD_COUNT = WORDS + """
SELECT word, count(*) AS n FROM words GROUP BY word"""

RUNNING_WORD_COUNT = WORDS + """
SELECT path, line_no, pos, word, row_number() OVER (PARTITION BY word ORDER BY path, line_no, pos) AS n
FROM words"""

LOG_LINE = (r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}) \[([^\]]*)\] "
            r"(TRACE|DEBUG|INFO|WARN|ERROR) +([^ ]+) - ((?s:.*))$")

LOGS = rf"""
WITH parsed AS (
  SELECT path, line_no, line,
         regexp_matches(line, '{LOG_LINE}')
           AND try_strptime(regexp_extract(line, '{LOG_LINE}', 1), '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL AS is_event,
         regexp_extract(line, '{LOG_LINE}', 1) AS stamp,
         regexp_extract(line, '{LOG_LINE}', 2) AS thread,
         regexp_extract(line, '{LOG_LINE}', 3) AS level,
         regexp_extract(line, '{LOG_LINE}', 4) AS logger,
         regexp_extract(line, '{LOG_LINE}', 5) AS message
  FROM app_log_lines
),
attached AS (
  SELECT *, max(CASE WHEN is_event THEN line_no END)
              OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS event_line
  FROM parsed
),
stacks AS (
  SELECT path, event_line, string_agg(line, chr(10) ORDER BY line_no) AS stack
  FROM attached WHERE NOT is_event AND line <> '' AND event_line IS NOT NULL
  GROUP BY path, event_line
),
events AS (
  SELECT a.path, a.line_no, strptime(a.stamp, '%Y-%m-%d %H:%M:%S.%g') AS ts, a.stamp, a.thread, a.level,
         a.logger, a.message,
         CASE WHEN starts_with(a.message, 'headers ') THEN substr(a.message, 9) END AS user_agent, s.stack
  FROM attached a LEFT JOIN stacks s ON s.path = a.path AND s.event_line = a.line_no
  WHERE a.is_event
)"""

LOG_INGEST = LOGS + """
SELECT path, line_no, ts, thread, level, logger, message, user_agent, stack FROM events"""

LOG_REJECTS = LOGS + """
SELECT path, line_no, line FROM attached WHERE NOT is_event AND line <> '' AND event_line IS NULL"""

LOG_EVENT_EXPORT = LOGS + """
SELECT path, line_no,
  CASE WHEN stack IS NULL THEN json_object('@timestamp', replace(stamp, ' ', 'T') || 'Z', 'level', level,
         'thread_name', thread, 'logger_name', logger, 'message', message)
       ELSE json_object('@timestamp', replace(stamp, ' ', 'T') || 'Z', 'level', level,
         'thread_name', thread, 'logger_name', logger, 'message', message, 'stack_trace', stack) END::VARCHAR AS body
FROM events WHERE level IN ('INFO', 'WARN', 'ERROR')"""

USER_AGENT_COUNTS = LOGS + """
SELECT ts::DATE AS day, user_agent, count(*) AS n FROM events WHERE user_agent IS NOT NULL GROUP BY 1, 2"""

LOG_LEVEL_COUNTS = LOGS + """
SELECT date_trunc('hour', ts) AS hour_start, level, logger, count(*) AS n, count(stack) AS with_stack
FROM events GROUP BY 1, 2, 3"""

EXCEPTIONS = LOGS + r""",
stack_lines AS (
  SELECT path, line_no, ts, generate_subscripts(string_split(stack, chr(10)), 1) AS k, unnest(string_split(stack, chr(10))) AS text
  FROM events WHERE stack IS NOT NULL
),
named AS (
  SELECT *, nullif(regexp_extract(text, '^(([A-Za-z0-9_$]+\.)+[A-Za-z0-9_$]*(Exception|Error))(:|$)', 1), '') AS exception FROM stack_lines
),
thrown AS (
  SELECT path, line_no, ts, k, exception,
         coalesce(lead(k) OVER (PARTITION BY path, line_no ORDER BY k), 1000000000) AS until
  FROM named WHERE exception IS NOT NULL
),
exceptions AS (
  SELECT t.path, t.line_no, t.ts, t.k, t.exception, (
    SELECT arg_min(struct_pack(f := CASE WHEN contains(n.text, '(') THEN split_part(substr(n.text, 5), '(', 1) END), n.k)
    FROM named n WHERE n.path = t.path AND n.line_no = t.line_no AND n.k > t.k AND n.k < t.until AND starts_with(n.text, chr(9) || 'at ')).f AS frame
  FROM thrown t
)"""

EXCEPTION_GROUPS = EXCEPTIONS + """
SELECT exception, frame, count(*) AS n, count(DISTINCT path) AS files, min(ts) AS first_ts, max(ts) AS last_ts
FROM exceptions GROUP BY exception, frame"""

REQUEST_TRACES = EXCEPTIONS + """,
covered AS (
  SELECT *, max(CASE WHEN user_agent IS NOT NULL THEN line_no END) OVER (PARTITION BY path, thread ORDER BY line_no) AS request FROM events
),
named_events AS (
  SELECT c.*, (SELECT arg_min(x.exception, x.k) FROM exceptions x WHERE x.path = c.path AND x.line_no = c.line_no) AS exception FROM covered c
)
SELECT path, request AS line_no, arg_min(ts, line_no) AS ts, thread, arg_min(user_agent, line_no) AS user_agent, count(*) AS n,
       count(*) FILTER (WHERE level = 'ERROR') AS errors, min(line_no) FILTER (WHERE level = 'ERROR') AS first_error,
       arg_min(exception, line_no) FILTER (WHERE exception IS NOT NULL) AS exception
FROM named_events WHERE request IS NOT NULL GROUP BY path, thread, request"""

STUDENT_DOCS_QUALITY = """
WITH d AS (
  SELECT doc_id, body, CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS obj FROM student_docs
)
SELECT doc_id, 'not_object' AS problem FROM d WHERE NOT obj
UNION ALL SELECT doc_id, 'id_missing' FROM d WHERE obj AND json_type(body, '$.id') IS NULL
UNION ALL SELECT doc_id, 'name_missing' FROM d
  WHERE obj AND (json_type(body, '$.name') IS NULL OR json_type(body, '$.name') = 'NULL')
UNION ALL SELECT doc_id, 'age_missing' FROM d WHERE obj AND json_type(body, '$.age') IS NULL
UNION ALL SELECT doc_id, 'age_not_number' FROM d
  WHERE obj AND json_type(body, '$.age') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
UNION ALL SELECT doc_id, 'address_missing' FROM d WHERE obj AND json_type(body, '$.address') IS NULL"""

STUDENT_UPDATE_REJECTS = """
SELECT update_id, doc_id,
       CASE WHEN body IS NULL THEN 'null_body' ELSE 'malformed' END AS reason
FROM student_updates
WHERE body IS NULL OR NOT CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END"""

UPSERT = """
WITH valid AS (
  SELECT * FROM student_updates WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
),
latest AS (
  SELECT doc_id, arg_max(body, struct_pack(s := sent_at, u := update_id)) AS body, max(sent_at) AS sent_at
  FROM valid GROUP BY doc_id
),
upserted AS (
  SELECT coalesce(l.doc_id, d.doc_id) AS doc_id, coalesce(l.body, d.body) AS body,
         CASE WHEN l.doc_id IS NOT NULL THEN l.sent_at ELSE d.indexed_at END AS indexed_at,
         CASE WHEN l.doc_id IS NOT NULL AND d.doc_id IS NOT NULL THEN 'replaced'
              WHEN l.doc_id IS NOT NULL THEN 'inserted' ELSE 'kept' END AS origin
  FROM student_docs d FULL OUTER JOIN latest l ON l.doc_id = d.doc_id
)"""

STUDENT_INDEX_UPSERT = UPSERT + """
SELECT doc_id, body, indexed_at, origin FROM upserted"""

STUDENT_INDEX_HISTORY = UPSERT + """,
writes AS (
  SELECT doc_id, NULL AS update_id, body, indexed_at AS dated, 0 AS later FROM student_docs
  UNION ALL SELECT doc_id, update_id, body, sent_at, 1 FROM valid
),
changed AS (
  SELECT *, lag(body) OVER (PARTITION BY doc_id ORDER BY later, dated, update_id) AS before FROM writes
)
SELECT doc_id, (row_number() OVER w)::INTEGER AS version, update_id, body, dated AS valid_from, lead(dated) OVER w AS valid_to
FROM changed WHERE before IS DISTINCT FROM body
WINDOW w AS (PARTITION BY doc_id ORDER BY later, dated, update_id)"""

STUDENT_LOOKUP = """
SELECT r.request_id, r.doc_id, d.doc_id IS NOT NULL AS found, d.body
FROM doc_requests r LEFT JOIN student_docs d ON d.doc_id = r.doc_id"""


def _bm25(corpus: str) -> str:
    return rf""",
docs AS (
  SELECT doc_id, list_transform(regexp_extract_all(json_extract_string(body, '$.address'), '[\pL\pN]+'),
                                lambda x: lower(x)) AS tok
  FROM {corpus}
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.address') = 'VARCHAR'
             ELSE false END
),
per_doc AS (
  SELECT doc_id, len(tok) AS dl, len(list_filter(tok, lambda x: x = 'mill')) AS tf0,
         len(list_filter(tok, lambda x: x = 'lane')) AS tf1
  FROM docs WHERE len(tok) > 0
),
stats AS (
  SELECT count(*) AS n, avg(dl) AS avgdl, count(*) FILTER (WHERE tf0 > 0) AS df0,
         count(*) FILTER (WHERE tf1 > 0) AS df1 FROM per_doc
),
scored AS (
  SELECT doc_id,
    ln(1 + (n - df0 + 0.5) / (df0 + 0.5)) * tf0 * 2.2 / (tf0 + 1.2 * (0.25 + 0.75 * dl / avgdl))
    + ln(1 + (n - df1 + 0.5) / (df1 + 0.5)) * tf1 * 2.2 / (tf1 + 1.2 * (0.25 + 0.75 * dl / avgdl)) AS score
  FROM per_doc, stats
)
SELECT (row_number() OVER (ORDER BY round(score, 6) DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scored WHERE score > 0 ORDER BY round(score, 6) DESC, doc_id LIMIT 10"""


MATCH_SEARCH = "WITH src AS (SELECT doc_id, body FROM student_docs)" + _bm25("src")

SEARCH_AFTER_UPSERT = UPSERT + _bm25("upserted")

STUDENT_SEARCH_INDEX = UPSERT + r""",
docs AS (
  SELECT doc_id, list_transform(regexp_extract_all(json_extract_string(body, '$.address'), '[\pL\pN]+'), lambda x: lower(x)) AS tok
  FROM upserted
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' AND json_type(body, '$.address') = 'VARCHAR' ELSE false END
)
SELECT term, doc_id, count(*) AS tf, any_value(doc_len) AS doc_len
FROM (SELECT doc_id, len(tok) AS doc_len, unnest(tok) AS term FROM docs) GROUP BY term, doc_id"""
