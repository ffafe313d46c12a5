"""Reference SQL (DuckDB dialect) stating what the jobs return.

Each constant computes one job's result directly over the landed tables,
registered as views under their own names, with plain ordered window functions.
It is the simple statement of the answer that the distributed Spark plans are
tested against; jobs whose answer is approximate, or which write to external
systems, have none.
"""

# Distinct messages of the sensor topic with their fields decoded and the first failed check.
SENSOR_DECODED = r"""
msgs AS (
  SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', log_time) AS log_time, value
  FROM sensor_messages),
split AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
                 ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM msgs),
fields AS (
  SELECT *, f[1] AS id,
         CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
         trim(f[3]) AS temp_text
  FROM split),
typed AS (
  SELECT *, CASE WHEN regexp_full_match(temp_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(TRY_CAST(temp_text AS DOUBLE)) THEN TRY_CAST(temp_text AS DOUBLE) END AS temp
  FROM fields),
decoded AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null' WHEN len(f) < 3 THEN 'fields'
                 WHEN ts IS NULL THEN 'ts' WHEN temp IS NULL THEN 'temp' END AS reason
  FROM typed),
readings AS (
  SELECT kafka_partition, kafka_offset, log_time, id, ts, temp, f[3] AS raw_temp
  FROM decoded WHERE reason IS NULL)"""

SENSOR_READINGS = "WITH " + SENSOR_DECODED


def _with_wm(delay: int) -> str:
    """Readings with the largest earlier ts (global arrival order) minus ``delay``, in seconds."""
    return SENSOR_READINGS + f""",
rwm AS (
  SELECT *, max(ts) OVER (ORDER BY log_time, kafka_partition, kafka_offset
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm_s
  FROM readings)"""


ARRIVAL = "log_time, kafka_partition, kafka_offset"

PARSE_READINGS = SENSOR_READINGS + """
SELECT kafka_partition, kafka_offset, log_time, id, ts, temp FROM readings"""

READING_QUARANTINE = SENSOR_READINGS + """
SELECT kafka_partition, kafka_offset, log_time, value, reason FROM decoded WHERE reason IS NOT NULL"""

INGEST_QUALITY_PER_PARTITION = _with_wm(2) + """,
landed AS (SELECT kafka_partition, count(*) AS landed FROM sensor_messages GROUP BY 1),
per AS (SELECT kafka_partition, count(*) AS messages,
               count(*) FILTER (WHERE reason = 'null') AS bad_null,
               count(*) FILTER (WHERE reason = 'fields') AS bad_fields,
               count(*) FILTER (WHERE reason = 'ts') AS bad_ts,
               count(*) FILTER (WHERE reason = 'temp') AS bad_temp,
               count(*) FILTER (WHERE reason IS NULL) AS good
        FROM decoded GROUP BY 1),
late AS (SELECT kafka_partition, count(*) AS late FROM rwm WHERE ts <= wm_s GROUP BY 1)
SELECT l.kafka_partition, l.landed, p.messages, l.landed - p.messages AS repeats,
       p.bad_null, p.bad_fields, p.bad_ts, p.bad_temp, p.good, coalesce(late.late, 0) AS late
FROM landed l JOIN per p USING (kafka_partition) LEFT JOIN late USING (kafka_partition)"""

WATERMARK_PER_READING = _with_wm(2) + """
SELECT kafka_partition, kafka_offset, id, make_timestamp(ts * 1000000) AS rt,
       make_timestamp(wm_s * 1000000) AS wm
FROM rwm"""

EVENT_TIME_DDL_SOURCE = _with_wm(5) + """
SELECT kafka_partition, kafka_offset, id, ts, temp, make_timestamp(ts * 1000000) AS rt,
       make_timestamp(wm_s * 1000000) AS wm
FROM rwm"""

PROCTIME_SOURCE_CHANGELOG = SENSOR_READINGS + """
SELECT kafka_partition, kafka_offset, true AS is_add, id, ts, temp, log_time AS pt FROM readings"""

PROCTIME_EVEN_TS_FILTER = SENSOR_READINGS + """
SELECT kafka_partition, kafka_offset, id, ts, temp, log_time AS pt FROM readings
WHERE ((ts % 2) + 2) % 2 = 0"""

CSV_SCAN_TEMP_FILTER = SENSOR_READINGS + """
SELECT kafka_partition, kafka_offset, id, ts, temp, 'filtered' AS label FROM readings WHERE temp > 29"""

SPLIT_HIGH_LOW = SENSOR_READINGS + """
SELECT kafka_partition, kafka_offset, id, ts, temp,
       CASE WHEN temp > 30 THEN 'high' ELSE 'low' END AS tag
FROM readings"""

CONNECT_COMAP_HIGH_LOW = SENSOR_READINGS + """
SELECT kafka_partition, kafka_offset, 'high' AS tag, id, NULL::BIGINT AS ts, temp FROM readings WHERE temp > 30
UNION ALL
SELECT kafka_partition, kafka_offset, 'low' AS tag, id, ts, temp FROM readings WHERE NOT temp > 30"""

GROUP_COUNT_PER_SENSOR = SENSOR_READINGS + """
SELECT id, count(*) AS ct FROM readings GROUP BY id"""

GROUP_MAX_PER_SENSOR = SENSOR_READINGS + """
SELECT id, max(temp) AS max_temp FROM readings GROUP BY id"""

OVER_ARRIVAL_COUNT_MAX = SENSOR_READINGS + f"""
SELECT kafka_partition, kafka_offset, id,
       count(*) OVER w AS cnt, max(temp) OVER w AS max_temp
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

ROLLING_MAX_TEMP = SENSOR_READINGS + f"""
SELECT kafka_partition, kafka_offset, id, first_value(ts) OVER w AS ts, max(temp) OVER w AS max_temp
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

REDUCE_LATEST_MAX_TEMP = SENSOR_READINGS + f"""
SELECT kafka_partition, kafka_offset, id, ts, max(temp) OVER w AS max_temp
FROM readings
WINDOW w AS (PARTITION BY id ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SENSOR_GROUP_MAX_CHANGELOG = SENSOR_READINGS + f""",
prior AS (
  SELECT *, max(temp) OVER (PARTITION BY id ORDER BY {ARRIVAL}
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM readings)
SELECT kafka_partition, kafka_offset, true AS is_add, id, temp AS max_temp FROM prior
WHERE before IS NULL OR temp > before
UNION ALL
SELECT kafka_partition, kafka_offset, false AS is_add, id, before AS max_temp FROM prior
WHERE before IS NOT NULL AND temp > before"""

ROW_TUMBLE_COUNT_5 = SENSOR_READINGS + f""",
numbered AS (SELECT id, row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL}) AS n FROM readings)
SELECT id, (n - 1) // 5 AS window_no, count(*) AS cnt FROM numbered GROUP BY 1, 2 HAVING count(*) = 5"""

ROW_SLIDE_COUNT_5_2 = SENSOR_READINGS + f""",
numbered AS (SELECT id, row_number() OVER (PARTITION BY id ORDER BY {ARRIVAL}) AS n FROM readings)
SELECT id, n AS row_no, least(n, 5) AS cnt FROM numbered WHERE n % 2 = 0"""


def _time_windows(size: int, slide: int, aggs: str, time_us: str = "ts * 1000000") -> str:
    """Group readings by id and every [k*slide, k*slide + size) window (in seconds) holding them."""
    k = (size + slide - 1) // slide
    return SENSOR_READINGS + f""",
t AS (SELECT *, {time_us} AS t_us FROM readings),
w AS (SELECT t.*, (floor(t_us / ({slide} * 1000000.0))::BIGINT - j) * {slide} * 1000000 AS start_us
      FROM t, range(0, {k}) r(j))
SELECT id, make_timestamp(start_us) AS window_start,
       make_timestamp(start_us + {size} * 1000000) AS window_end, {aggs}
FROM w WHERE t_us < start_us + {size} * 1000000
GROUP BY id, start_us"""


TUMBLE_COUNT_10S = _time_windows(10, 10, "count(*) AS cnt")
TUMBLE_SUM_10S = _time_windows(10, 10, "sum(temp::DECIMAL(38,10))::DOUBLE AS temp_sum")
TUMBLE_SUM_RECORD_50S = _time_windows(
    50, 50, f"first(ts ORDER BY {ARRIVAL}) AS ts, sum(temp::DECIMAL(38,10))::DOUBLE AS temp")
SLIDE_SUM_30S_5S = _time_windows(30, 5, "sum(temp::DECIMAL(38,10))::DOUBLE AS temp_sum")
SLIDE_COUNT_10S_5S = _time_windows(10, 5, "count(*) AS cnt")
HOP_COUNT_10S_2S = _time_windows(10, 2, "count(*) AS cnt")
PROC_TUMBLE_COUNT_10S = _time_windows(10, 10, "count(*) AS cnt", "epoch_us(log_time)")
PROC_SLIDE_COUNT_10S_5S = _time_windows(10, 5, "count(*) AS cnt", "epoch_us(log_time)")
SENSOR_WINDOW_SUMMARY_10S = _time_windows(
    10, 10, "count(*) AS cnt, sum(temp::DECIMAL(38,10))::DOUBLE AS temp_sum, max(temp) AS temp_max, "
            "count(*) FILTER (WHERE temp > 30) AS high")


def _sessions(time_us: str, extra: str = "", source: str = "readings") -> str:
    """Sessions per id: sorted by time, a gap of more than 5 s starts a new one."""
    return f""",
t AS (SELECT *, {time_us} AS t_us FROM {source}),
g AS (SELECT *, CASE WHEN t_us - lag(t_us) OVER o > 5000000 OR lag(t_us) OVER o IS NULL
                     THEN 1 ELSE 0 END AS starts
      FROM t WINDOW o AS (PARTITION BY id ORDER BY t_us, {ARRIVAL})),
s AS (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY t_us, {ARRIVAL}
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM g)
SELECT id, make_timestamp(min(t_us)) AS window_start, make_timestamp(max(t_us) + 5000000) AS window_end,
       count(*) AS cnt{extra}
FROM s GROUP BY id, session_no"""


SESSION_COUNT_5S = SENSOR_READINGS + _sessions("ts * 1000000")
PROC_SESSION_COUNT_5S = SENSOR_READINGS + _sessions("epoch_us(log_time)")

JUMPS = f""",
jumps AS (
  SELECT *, lag(temp) OVER (PARTITION BY id ORDER BY {ARRIVAL}) AS prev_temp,
         coalesce(abs(temp::DECIMAL(38,10) - lag(temp) OVER (PARTITION BY id ORDER BY {ARRIVAL})::DECIMAL(38,10)) > 10, false) AS jump
  FROM readings)"""

JUMP_ALERTS = SENSOR_READINGS + JUMPS + """
SELECT kafka_partition, kafka_offset, id, prev_temp, temp FROM jumps WHERE jump"""

JUMP_FLAGS = SENSOR_READINGS + JUMPS + """
SELECT kafka_partition, kafka_offset, id, temp, jump FROM jumps"""

JUMP_ALERT_COUNTS_PER_SENSOR = SENSOR_READINGS + JUMPS + """
SELECT id, count(*) AS readings, count(*) FILTER (WHERE jump) AS alerts FROM jumps GROUP BY id"""

SENSOR_SESSIONS_SUMMARY = SENSOR_READINGS + JUMPS + _sessions(
    "ts * 1000000", ", max(temp) AS temp_max, count(*) FILTER (WHERE jump) AS jumps", source="jumps")

LATENESS_CLASSES = _with_wm(2) + """,
c AS (SELECT *, floor(ts / 5.0)::BIGINT * 5 AS ws FROM rwm)
SELECT kafka_partition, kafka_offset, id, make_timestamp(ws * 1000000) AS window_start,
       make_timestamp(wm_s * 1000000) AS wm,
       CASE WHEN wm_s IS NULL OR wm_s < ws + 5 THEN 'on_time'
            WHEN wm_s < ws + 5 + 1 THEN 'late_allowed' ELSE 'too_late' END AS class
FROM c"""

LATE_ROWS_TUMBLE = _with_wm(2) + """
SELECT kafka_partition, kafka_offset, id, ts, temp FROM rwm
WHERE wm_s >= floor(ts / 5.0)::BIGINT * 5 + 5 + 1"""

KAFKA_SENSOR_LATE_TUMBLE_SUM = _with_wm(2) + f""",
c AS (SELECT *, floor(ts / 5.0)::BIGINT * 5 AS ws FROM rwm),
k AS (SELECT *, CASE WHEN wm_s IS NULL OR wm_s < ws + 5 THEN 'on_time'
                     WHEN wm_s < ws + 5 + 1 THEN 'late_allowed' ELSE 'too_late' END AS class FROM c)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       first(ts ORDER BY {ARRIVAL}) AS ts, sum(temp::DECIMAL(38,10))::DOUBLE AS temp_sum,
       count(*) FILTER (WHERE class = 'late_allowed') AS late_updates
FROM k WHERE class <> 'too_late' GROUP BY id, ws"""

TUMBLE_COUNT_10S_DROP_LATE = _with_wm(2) + """,
c AS (SELECT *, floor(ts / 10.0)::BIGINT * 10 AS ws FROM rwm)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS cnt
FROM c WHERE wm_s IS NULL OR wm_s < ws + 10 GROUP BY id, ws"""

# Messages whose id and ts are good, whatever the temperature, with the 2-second watermark.
_ID_TS_WM = "WITH " + SENSOR_DECODED + f""",
idts AS (SELECT * FROM decoded WHERE value IS NOT NULL AND len(f) >= 3 AND ts IS NOT NULL),
mwm AS (SELECT *, max(ts) OVER (ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm_s
        FROM idts)"""

SLIDE_COUNT_LATE = _ID_TS_WM + """,
w AS (SELECT mwm.*, (floor(ts / 5.0)::BIGINT - j) * 5 AS ws FROM mwm, range(0, 6) r(j)),
k AS (SELECT *, CASE WHEN wm_s IS NULL OR wm_s < ws + 30 THEN 'on_time'
                     WHEN wm_s < ws + 30 + 2 THEN 'late_allowed' ELSE 'too_late' END AS class FROM w)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 30) * 1000000) AS window_end,
       count(*) AS cnt, count(*) FILTER (WHERE class = 'late_allowed') AS late_updates
FROM k WHERE class <> 'too_late' GROUP BY id, ws"""

LATE_ROWS_SLIDE = _ID_TS_WM + """
SELECT kafka_partition, kafka_offset, id, ts FROM mwm WHERE wm_s >= floor(ts / 5.0)::BIGINT * 5 + 30 + 2"""

OVER_EVENT_TIME_COUNT = _with_wm(0) + """,
kept AS (SELECT * FROM rwm WHERE wm_s IS NULL OR ts > wm_s)
SELECT kafka_partition, kafka_offset, id, ts,
       count(*) OVER (PARTITION BY id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cnt
FROM kept"""


def _recursive(prefix: str) -> str:
    return prefix.replace("WITH ", "WITH RECURSIVE ", 1)


def _no_drop(order: str, t_expr: str, deadline: str, fires: str, source: str) -> str:
    """The no-drop rule as a recursive walk over each id's readings, one row per step."""
    return f""",
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {order}) AS rn, {t_expr} AS t FROM {source}),
last_rn AS (SELECT id, max(rn) AS rn FROM r GROUP BY id),
walk AS (
  SELECT id, rn, {deadline.format(e='r')} AS d, t AS armed, temp AS last_temp,
         NULL::BIGINT AS alert_armed, NULL::BIGINT AS alert_d
  FROM r WHERE rn = 1
  UNION ALL
  SELECT r.id, r.rn,
         CASE WHEN s.fire AND r.temp > s.last_temp THEN {deadline.format(e='r')}
              WHEN s.fire THEN NULL
              WHEN r.temp < s.last_temp THEN NULL
              WHEN r.temp > s.last_temp AND s.d IS NULL THEN {deadline.format(e='r')}
              ELSE s.d END,
         CASE WHEN s.fire AND r.temp > s.last_temp THEN r.t
              WHEN s.fire THEN NULL
              WHEN r.temp < s.last_temp THEN NULL
              WHEN r.temp > s.last_temp AND s.d IS NULL THEN r.t
              ELSE s.armed END,
         r.temp,
         CASE WHEN s.fire THEN s.armed END,
         CASE WHEN s.fire THEN s.d END
  FROM (SELECT w.*, r2.rn AS next_rn, (w.d IS NOT NULL AND {fires}) AS fire
        FROM walk w JOIN r r2 ON r2.id = w.id AND r2.rn = w.rn + 1) s
  JOIN r ON r.id = s.id AND r.rn = s.next_rn),
alerts AS (
  SELECT id, alert_armed AS armed, alert_d AS deadline FROM walk WHERE alert_d IS NOT NULL
  UNION ALL
  SELECT w.id, w.armed, w.d FROM walk w JOIN last_rn l ON l.id = w.id AND l.rn = w.rn WHERE w.d IS NOT NULL)"""


NO_DROP_ALERTS_EVENT_TIME = _recursive(SENSOR_READINGS) + _no_drop(
    f"ts, {ARRIVAL}", "ts", "{e}.t + 10", "r2.t > w.d", "readings") + """
SELECT id, armed AS armed_at, deadline FROM alerts"""

NO_DROP_ALERTS_WATERMARK_ANCHOR = _recursive(_with_wm(2)) + _no_drop(
    ARRIVAL, "ts", "coalesce({e}.wm_s, {e}.ts - 2) + 10", "r2.wm_s IS NOT NULL AND r2.wm_s >= w.d",
    "rwm") + """
SELECT id, armed AS armed_at, deadline FROM alerts"""

PROC_NO_DROP_ALERTS = _recursive(SENSOR_READINGS) + _no_drop(
    ARRIVAL, "epoch_us(log_time)", "{e}.t + 10000000", "r2.t > w.d", "readings") + """
SELECT id, make_timestamp(armed) AS armed_at, make_timestamp(deadline) AS deadline FROM alerts"""

KAFKA_SENSOR_COUNT_WARNINGS = _recursive(SENSOR_READINGS) + _no_drop(
    ARRIVAL, "epoch_us(log_time)", "{e}.t + 10000000", "r2.t > w.d", "readings") + f"""
SELECT 'count' AS channel, id, kafka_partition, kafka_offset,
       count(*) OVER (PARTITION BY id ORDER BY {ARRIVAL} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count,
       NULL::TIMESTAMP AS armed_at, NULL::TIMESTAMP AS deadline
FROM readings
UNION ALL
SELECT 'warn', id, NULL::INTEGER, NULL::BIGINT, NULL::BIGINT, make_timestamp(armed), make_timestamp(deadline)
FROM alerts"""

# Distinct messages of the text topic and their word tokens with positions.
WORD_TOKENS = """WITH
wmsgs AS (
  SELECT DISTINCT kafka_partition, kafka_offset, timezone('UTC', log_time) AS log_time, value
  FROM word_messages),
arrs AS (
  SELECT *, CASE WHEN value IS NULL THEN []::VARCHAR[]
                 WHEN value = '' THEN ['']
                 WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS arr
  FROM wmsgs),
tokens AS (
  SELECT kafka_partition, kafka_offset, log_time, unnest(arr) AS word,
         (generate_subscripts(arr, 1) - 1)::INTEGER AS pos
  FROM arrs)"""

TOKEN_ORDER = "log_time, kafka_partition, kafka_offset, pos"

TOKENIZE_LINES = WORD_TOKENS + """
SELECT kafka_partition, kafka_offset, pos, word FROM tokens"""

WORD_COUNT_BATCH = WORD_TOKENS + """
SELECT word, count(*) AS count FROM tokens GROUP BY word"""

RUNNING_WORD_COUNT = WORD_TOKENS + f"""
SELECT kafka_partition, kafka_offset, pos, word,
       count(*) OVER (PARTITION BY word ORDER BY {TOKEN_ORDER} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tokens"""

WORD_COUNT_CHANGELOG = WORD_TOKENS + f""",
rc AS (SELECT *, count(*) OVER (PARTITION BY word ORDER BY {TOKEN_ORDER}
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c FROM tokens)
SELECT kafka_partition, kafka_offset, pos, true AS is_add, word, c AS count FROM rc
UNION ALL
SELECT kafka_partition, kafka_offset, pos, false AS is_add, word, c - 1 AS count FROM rc WHERE c > 1"""

FIRST_OCCURRENCE_WORDS = WORD_TOKENS + f""",
rn AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY {TOKEN_ORDER}) AS n FROM tokens)
SELECT word, kafka_partition, kafka_offset, pos FROM rn WHERE n = 1"""

REPEAT_WORDS_SET_FILTER = WORD_TOKENS + f""",
rn AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY {TOKEN_ORDER}) AS n FROM tokens)
SELECT kafka_partition, kafka_offset, pos, word FROM rn
WHERE n > 1 OR word IN (SELECT word FROM seen_words)"""

FILTER_LENGTH_LINES = WORD_TOKENS + """
SELECT kafka_partition, kafka_offset, value FROM wmsgs WHERE value IS NOT NULL AND length(value) > 2"""

FILTER_KEYWORD_LINES = WORD_TOKENS + """
SELECT kafka_partition, kafka_offset, value FROM wmsgs WHERE value IS NOT NULL AND contains(value, 'lo')"""

LINE_RUNNING_COUNT = WORD_TOKENS + """
SELECT kafka_partition, kafka_offset, value,
       count(*) OVER (PARTITION BY value ORDER BY log_time, kafka_partition, kafka_offset
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM wmsgs WHERE value IS NOT NULL"""

WORD_COUNT_PER_MINUTE = WORD_TOKENS + """,
m AS (SELECT *, floor(epoch_us(log_time) / 60000000.0)::BIGINT * 60000000 AS start_us FROM tokens)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       word, count(*) AS count
FROM m GROUP BY start_us, word"""

NEW_WORDS_PER_MINUTE = WORD_TOKENS + f""",
rn AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY {TOKEN_ORDER}) AS n FROM tokens),
m AS (SELECT floor(epoch_us(log_time) / 60000000.0)::BIGINT * 60000000 AS start_us FROM rn WHERE n = 1)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 60000000) AS window_end,
       count(*) AS new_words
FROM m GROUP BY start_us"""

KAFKA_SENSOR_COUNT_JDBC_UPSERT = SENSOR_READINGS + """,
counts AS (SELECT id, count(*) AS ct FROM readings WHERE length(id) <= 20 GROUP BY id)
SELECT id, ct FROM counts
UNION ALL
SELECT id, ct FROM sensor_ct WHERE id NOT IN (SELECT id FROM counts)"""

SENSOR_LATEST_TEMP_HASH = SENSOR_READINGS + f""",
latest AS (SELECT id AS field, last(raw_temp ORDER BY {ARRIVAL}) AS value FROM readings GROUP BY id)
SELECT field, value FROM latest
UNION ALL
SELECT field, value FROM sensor_hash WHERE field NOT IN (SELECT field FROM latest)"""

FILE_LINES_TO_TOPIC = SENSOR_READINGS + """
SELECT value FROM msgs WHERE value IS NOT NULL"""

SQL_QUERY_OVER_STREAM = SENSOR_READINGS + """
SELECT id, count(*) AS readings, max(temp) AS max_temp, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings GROUP BY id"""

KAFKA_WORD_COUNT_MYSQL_UPSERT = WORD_TOKENS + """,
counts AS (SELECT word, count(*) AS count FROM tokens GROUP BY word)
SELECT word, count FROM counts
UNION ALL
SELECT word, count FROM wordcount WHERE word NOT IN (SELECT word FROM counts)"""

KAFKA_WORD_COUNT_SEARCH_INDEX = WORD_TOKENS + """
SELECT sha256(word) AS doc_id, word, count(*) AS count FROM tokens GROUP BY word"""

SENSOR_INGEST_EXACTLY_ONCE = PARSE_READINGS
SOCKET_LINE_WORD_COUNT = RUNNING_WORD_COUNT

TRENDING_WORDS_PER_HOUR = WORD_TOKENS + """,
counts AS (
  SELECT epoch_us(log_time) // 3600000000 AS hour, word, count(*) AS count FROM tokens GROUP BY ALL),
rises AS (
  SELECT a.hour, a.word, a.count, a.count - coalesce(b.count, 0) AS rise
  FROM counts a LEFT JOIN counts b ON b.word = a.word AND b.hour = a.hour - 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY rise DESC, word) AS rank FROM rises WHERE rise > 0)
SELECT make_timestamp(hour * 3600000000) AS window_start, make_timestamp((hour + 1) * 3600000000) AS window_end,
       rank, word, count, rise
FROM ranked WHERE rank <= 10"""

SENSOR_STORE_DRIFT = SENSOR_READINGS + f""",
topic AS (
  SELECT id, CASE WHEN length(id) <= 20 THEN count(*) END AS topic_ct,
         arg_max(raw_temp, ({ARRIVAL})) AS topic_temp
  FROM readings GROUP BY id)
SELECT id, ct AS stored_ct, topic_ct, h.value AS stored_temp, topic_temp
FROM topic FULL JOIN sensor_ct USING (id) FULL JOIN (SELECT field AS id, value FROM sensor_hash) h USING (id)
WHERE ct IS DISTINCT FROM topic_ct OR h.value IS DISTINCT FROM topic_temp"""

SENSOR_HOURLY_TABLE = SENSOR_READINGS + """
SELECT id, make_timestamp(ts // 3600 * 3600000000) AS window_start,
       make_timestamp((ts // 3600 + 1) * 3600000000) AS window_end, count(*) AS cnt,
       sum(temp::DECIMAL(38, 10))::DOUBLE AS temp_sum, max(temp) AS temp_max,
       min(log_time::DATE) AS first_run, max(log_time::DATE) AS last_run
FROM readings GROUP BY id, ts // 3600"""

QUARANTINE_RECOVERY = SENSOR_READINGS + r""",
bad AS (
  SELECT kafka_partition, kafka_offset, reason,
         CASE WHEN contains(value, ',') THEN f ELSE string_split(regexp_replace(value, ';+$', ''), ';') END AS g
  FROM decoded WHERE reason IS NOT NULL),
again AS (
  SELECT *, trim(g[3]) AS t, CASE WHEN regexp_full_match(trim(g[2], ' '), '[+-]?[0-9]+(\.[0-9]+)?')
                                  THEN TRY_CAST(string_split(trim(g[2], ' '), '.')[1] AS BIGINT) END AS ts
  FROM bad),
passed AS (
  SELECT *, coalesce(len(g) >= 3 AND ts IS NOT NULL AND isfinite(TRY_CAST(t AS DOUBLE))
            AND regexp_full_match(t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false) AS recovered
  FROM again)
SELECT kafka_partition, kafka_offset, reason, recovered, CASE WHEN recovered THEN g[1] END AS id,
       CASE WHEN recovered THEN ts END AS ts, CASE WHEN recovered THEN TRY_CAST(t AS DOUBLE) END AS temp
FROM passed"""

OVER_EVENT_TIME_COUNT_STREAM = OVER_EVENT_TIME_COUNT
SLIDE_COUNT_LATE_STREAM = SLIDE_COUNT_LATE

CURATED_READINGS = SENSOR_READINGS + f""",
gaps AS (SELECT *, lag(log_time) OVER (PARTITION BY id, ts, temp ORDER BY {ARRIVAL}) AS before FROM readings),
kept AS (
  SELECT *, epoch_us(log_time) // 1000000 - ts::HUGEINT AS delay
  FROM gaps WHERE before IS NULL OR log_time - before > INTERVAL 2 SECONDS),
placed AS (
  SELECT id, delay, row_number() OVER (PARTITION BY id ORDER BY delay) AS place, count(*) OVER (PARTITION BY id) AS n FROM kept),
lags AS (SELECT id, CASE WHEN delay BETWEEN -1 AND 1 THEN 0 ELSE delay END AS lag FROM placed WHERE place = (n + 1) // 2)
SELECT kafka_partition, kafka_offset, id, ts, TRY_CAST(ts + lag AS BIGINT) AS event_ts, TRY_CAST(lag AS BIGINT) AS clock_lag, temp
FROM kept JOIN lags USING (id)"""

# The temperature in force in each second would be too many rows; a stretch crosses at most one full hour.
SENSOR_HOURLY_MEAN_TEMP = SENSOR_READINGS + f""",
latest AS (SELECT id, ts, arg_max(temp, ({ARRIVAL})) AS temp FROM readings GROUP BY id, ts),
held AS (
  SELECT id, ts, temp, least(lead(ts::HUGEINT) OVER (PARTITION BY id ORDER BY ts), ts::HUGEINT + 3600) AS until,
         ts::HUGEINT - ((ts::HUGEINT % 3600) + 3600) % 3600 AS hour, lead(ts) OVER (PARTITION BY id ORDER BY ts) AS next_ts
  FROM latest),
pieces AS (
  SELECT id, temp, hour AS hour_start, least(until, hour + 3600) - ts AS s FROM held WHERE next_ts IS NOT NULL
  UNION ALL
  SELECT id, temp, hour + 3600, until - hour - 3600 FROM held WHERE next_ts IS NOT NULL AND until > hour + 3600)
SELECT id, hour_start::BIGINT AS hour_start, sum(s)::BIGINT AS covered_s, sum(temp * s) / sum(s) AS temp_mean
FROM pieces GROUP BY id, hour_start"""

SILENT_SENSORS = SENSOR_READINGS + f""",
gaps AS (SELECT id, log_time, epoch_us(log_time) - epoch_us(lag(log_time) OVER (PARTITION BY id ORDER BY {ARRIVAL})) AS pause FROM readings),
seen AS (
  SELECT id, max(log_time) AS last_seen, max(pause) AS pause, (SELECT max(epoch_us(log_time)) FROM msgs) - max(epoch_us(log_time)) AS silence
  FROM gaps GROUP BY id)
SELECT id, last_seen, silence / 1000000 AS silence_s, pause / 1000000 AS longest_pause_s FROM seen WHERE silence > pause
UNION ALL
SELECT DISTINCT id, NULL, NULL, NULL FROM sensor_ct WHERE id NOT IN (SELECT id FROM readings)"""

TOPIC_LANDING_RANGES = """
WITH landed AS (
  SELECT DISTINCT 'sensor_messages' AS topic, kafka_partition, kafka_offset FROM sensor_messages
  UNION ALL
  SELECT DISTINCT 'word_messages', kafka_partition, kafka_offset FROM word_messages),
numbered AS (
  SELECT *, kafka_offset - row_number() OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS series FROM landed),
ranges AS (
  SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset
  FROM numbered GROUP BY topic, kafka_partition, series)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY first_offset) - 1 AS missing_before
FROM ranges"""
