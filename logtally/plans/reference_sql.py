"""Reference SQL (DuckDB dialect) stating what each exactly specified job returns.

Tests run these over the same tables, registered as views under their names,
and compare the rows with the Spark jobs. DuckDB matches regular expressions
with RE2 rather than Java's engine, so Java's ``.`` (any character but a line
terminator) is spelled out as a character class; otherwise the grammars read
the same, and RE2's leftmost-first matching gives the same groups.
"""

from __future__ import annotations

# Java's "." : anything except \n, \r, U+0085, U+2028, U+2029.
_DOT = r"[^\n\r\x{85}\x{2028}\x{2029}]"
_TIMED = rf"({_DOT}*) \[{_DOT}*\] (INFO|ERROR|WARN|DEBUG){_DOT}*- ({_DOT}*)"
_ERROR = rf"({_DOT}*) \[{_DOT}*\] (ERROR){_DOT}*- ({_DOT}*)"
_LEVEL = rf"(INFO|ERROR|WARN|DEBUG){_DOT}*- ({_DOT}*)"
_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"
_CLOCK = r"^[ \t]*([0-9]{1,9}):([0-9]{1,9}):([0-9]{1,9})\.([0-9]{1,9})"


def _ms(text: str) -> str:
    parts = [f"TRY_CAST(regexp_extract({text}, '{_CLOCK}', {i}) AS BIGINT)" for i in (1, 2, 3, 4)]
    return (
        f"CASE WHEN regexp_matches({text}, '{_CLOCK}') THEN "
        f"{parts[0]} * 3600000 + {parts[1]} * 60000 + {parts[2]} * 1000 + {parts[3]} END"
    )


def _label(bucket: str, n: str) -> str:
    in_hour = f"((((({bucket}) % 3600) * (({n}) % 3600)) % 3600 + 3600) % 3600)"
    return f"printf('%02d:%02d', {in_hour} // 60, {in_hour} % 60)"


def _u16(text: str) -> str:
    return f"(length({text}) + length(regexp_replace({text}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


_VISIBLE = (
    "visible AS (SELECT l.line_id, l.file_id, f.path, l.line_no, l.line "
    "FROM log_lines l JOIN log_files f USING (file_id) "
    "WHERE regexp_full_match(f.path, '/logs/input/[^/_.][^/]*'))"
)
_TIMED_CTE = (
    f"timed AS (SELECT line_id, file_id, line_no, line, regexp_extract(line, '{_TIMED}', 1) AS time_text, "
    f"regexp_extract(line, '{_TIMED}', 2) AS level, regexp_extract(line, '{_TIMED}', 3) AS message "
    f"FROM visible WHERE regexp_extract(line, '{_TIMED}', 2) <> '')"
)
_ERROR_CTE = (
    f"errs AS (SELECT line_id, file_id, line_no, line, regexp_extract(line, '{_ERROR}', 1) AS time_text, "
    f"'ERROR' AS level, regexp_extract(line, '{_ERROR}', 3) AS message "
    f"FROM visible WHERE regexp_extract(line, '{_ERROR}', 2) <> '')"
)
_LEVEL_CTE = (
    f"lvl AS (SELECT line_id, file_id, line_no, line, regexp_extract(line, '{_LEVEL}', 1) AS level, "
    f"regexp_extract(line, '{_LEVEL}', 2) AS message "
    f"FROM visible WHERE regexp_extract(line, '{_LEVEL}', 1) <> '')"
)
_MATCHED_TIMED = (
    f"mt AS (SELECT *, {_ms('time_text')} AS ms FROM timed WHERE regexp_matches(message, '{_PATTERN}'))"
)
_MATCHED_ERRORS = (
    f"me AS (SELECT *, {_ms('time_text')} AS ms FROM errs WHERE regexp_matches(message, '{_PATTERN}'))"
)
_DISTRIBUTION = (
    "dist AS (SELECT bucket, level, count(*) AS match_count FROM "
    "(SELECT ms // 2000 AS bucket, level FROM mt WHERE ms IS NOT NULL) GROUP BY bucket, level)"
)
_ERROR_BUCKETS = (
    "eb AS (SELECT ms // 2000 AS bucket, count(*) AS match_count FROM me WHERE ms IS NOT NULL GROUP BY 1)"
)


def _with(*ctes: str) -> str:
    return "WITH " + ", ".join(ctes) + " "


SCAN_LOGS = _with(_VISIBLE) + "SELECT line_id, file_id, path, line_no, line FROM visible"

SCAN_LOGS_RECURSIVE = (
    "SELECT l.line_id, l.file_id, f.path, l.line_no, l.line FROM log_lines l JOIN log_files f USING (file_id) "
    "WHERE regexp_full_match(f.path, '/logs/input/[^/_.][^/]*(/[^/_.][^/]*)*')"
)

PARSE_TIMED_LOGS = _with(_VISIBLE, _TIMED_CTE) + "SELECT line_id, time_text, level, message FROM timed"

PARSE_ERROR_LOGS = _with(_VISIBLE, _ERROR_CTE) + "SELECT line_id, time_text, level, message FROM errs"

PARSE_LEVEL_LOGS = _with(_VISIBLE, _LEVEL_CTE) + "SELECT line_id, level, message FROM lvl"

GREP_MATCHING_LINES = (
    _with(_VISIBLE, _LEVEL_CTE)
    + f"SELECT line_id, level, message FROM lvl WHERE regexp_matches(message, '{_PATTERN}')"
)

TIME_BUCKETS = (
    _with(_VISIBLE, _TIMED_CTE, f"t AS (SELECT line_id, level, {_ms('time_text')} AS ms FROM timed)")
    + f"SELECT line_id, level, ms AS ms_of_day, ms // 2000 AS bucket, "
    f"CASE WHEN ms IS NOT NULL THEN {_label('ms // 2000', '2')} END AS interval_start FROM t"
)

BAD_TIME_LINES = (
    _with(_VISIBLE, _TIMED_CTE, _MATCHED_TIMED)
    + "SELECT line_id, file_id, line_no, time_text, line FROM mt WHERE ms IS NULL"
)

UNPARSED_LINES = _with(_VISIBLE) + (
    "SELECT line_id, file_id, line_no, line, "
    "CASE WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank' "
    "WHEN regexp_matches(line, '^[ \\t]+(at |Caused by)') THEN 'continuation' ELSE 'other' END AS reason "
    f"FROM visible WHERE regexp_extract(line, '{_LEVEL}', 1) = ''"
)

LEVEL_PARSER_DISAGREEMENTS = _with(_VISIBLE) + (
    f"SELECT DISTINCT line_id, line, regexp_extract(line, '{_TIMED}', 2) AS timed_level, "
    f"regexp_extract(line, '{_LEVEL}', 1) AS first_level FROM visible "
    f"WHERE regexp_extract(line, '{_TIMED}', 2) <> '' AND regexp_extract(line, '{_LEVEL}', 1) <> '' "
    f"AND regexp_extract(line, '{_TIMED}', 2) <> regexp_extract(line, '{_LEVEL}', 1)"
)

DEDUPLICATE_LOG_LINES = "SELECT DISTINCT line_id, file_id, line_no, line FROM log_lines"

STRUCTURE_LOG_LINES = _with(
    _VISIBLE,
    "d AS (SELECT DISTINCT line_id, file_id, path, line_no, line FROM visible)",
    f"p AS (SELECT *, NULLIF(regexp_extract(line, '{_LEVEL}', 1), '') AS level, "
    f"NULLIF(regexp_extract(line, '{_TIMED}', 2), '') AS timed_level FROM d)",
    f"q AS (SELECT *, CASE WHEN level IS NOT NULL THEN regexp_extract(line, '{_LEVEL}', 2) END AS message, "
    f"CASE WHEN timed_level IS NOT NULL THEN regexp_extract(line, '{_TIMED}', 1) END AS time_text FROM p)",
) + (
    f"SELECT line_id, file_id, path, line_no, line, level, message, timed_level, {_ms('time_text')} AS ms_of_day, "
    f"{_u16('message')} AS message_length, "
    f"coalesce(regexp_matches(message, '{_PATTERN}'), false) AS matches FROM q"
)

PATTERN_DISTRIBUTION_SKIP_BAD_TIMES = (
    _with(_VISIBLE, _TIMED_CTE, _MATCHED_TIMED, _DISTRIBUTION)
    + f"SELECT {_label('bucket', '2')} AS interval_start, level, match_count, bucket FROM dist"
)

ERROR_INTERVALS_SKIP_BAD_TIMES = (
    _with(_VISIBLE, _ERROR_CTE, _MATCHED_ERRORS, _ERROR_BUCKETS)
    + f"SELECT match_count, {_label('bucket', '2')} AS interval_start, bucket FROM eb"
)

LEVEL_COUNTS = _with(_VISIBLE, _LEVEL_CTE) + "SELECT level, count(*) AS message_count FROM lvl GROUP BY level"

LONGEST_MATCH_BY_LEVEL = _with(_VISIBLE, _LEVEL_CTE) + (
    f"SELECT level, max({_u16('message')}) AS max_length FROM lvl "
    f"WHERE regexp_matches(message, '{_PATTERN}') GROUP BY level"
)

LEVEL_COUNTS_TSV = _with(_VISIBLE, _LEVEL_CTE) + (
    "SELECT row_number() OVER (ORDER BY level) AS line_no, level || chr(9) || CAST(n AS VARCHAR) AS text "
    "FROM (SELECT level, count(*) AS n FROM lvl GROUP BY level)"
)

MATCH_RATE_BY_LEVEL = _with(_VISIBLE, _LEVEL_CTE) + (
    f"SELECT level, count(*) AS message_count, "
    f"count(*) FILTER (WHERE regexp_matches(message, '{_PATTERN}')) AS match_count, "
    f"count(*) FILTER (WHERE regexp_matches(message, '{_PATTERN}')) / count(*) AS match_share "
    "FROM lvl GROUP BY level"
)

PATTERN_OCCURRENCE_COUNTS = _with(_VISIBLE, _LEVEL_CTE) + (
    f"SELECT level, count(*) AS match_lines, sum(n) AS occurrences FROM "
    f"(SELECT level, len(regexp_extract_all(message, '{_PATTERN}')) AS n FROM lvl) WHERE n > 0 GROUP BY level"
)

LONGEST_MATCHING_MESSAGE_TEXT = _with(_VISIBLE, _LEVEL_CTE) + (
    "SELECT level, line_id, message, max_length FROM ("
    f"SELECT level, line_id, message, {_u16('message')} AS max_length, row_number() OVER "
    f"(PARTITION BY level ORDER BY {_u16('message')} DESC, line_id) AS r "
    f"FROM lvl WHERE regexp_matches(message, '{_PATTERN}')) WHERE r = 1"
)

BUSIEST_INTERVALS_BY_LEVEL = _with(_VISIBLE, _TIMED_CTE, _MATCHED_TIMED, _DISTRIBUTION) + (
    f"SELECT level, bucket, {_label('bucket', '2')} AS interval_start, match_count FROM ("
    "SELECT *, row_number() OVER (PARTITION BY level ORDER BY match_count DESC, bucket) AS r FROM dist) "
    "WHERE r = 1"
)

INTERVAL_LEVEL_MATRIX = _with(_VISIBLE, _TIMED_CTE, _MATCHED_TIMED, _DISTRIBUTION) + (
    f"SELECT bucket, {_label('bucket', '2')} AS interval_start, "
    "sum(CASE WHEN level = 'DEBUG' THEN match_count ELSE 0 END) AS debug_count, "
    "sum(CASE WHEN level = 'ERROR' THEN match_count ELSE 0 END) AS error_count, "
    "sum(CASE WHEN level = 'INFO' THEN match_count ELSE 0 END) AS info_count, "
    "sum(CASE WHEN level = 'WARN' THEN match_count ELSE 0 END) AS warn_count, "
    "sum(match_count) AS total_count FROM dist GROUP BY bucket"
)

TOP_ERROR_INTERVALS = _with(_VISIBLE, _ERROR_CTE, _MATCHED_ERRORS, _ERROR_BUCKETS) + (
    f"SELECT row_number() OVER (ORDER BY match_count DESC, bucket) AS rank, bucket, "
    f"{_label('bucket', '2')} AS interval_start, match_count FROM eb "
    "ORDER BY match_count DESC, bucket LIMIT 10"
)

TOP_INTERVAL_ERROR_LINES = _with(_VISIBLE, _ERROR_CTE, _MATCHED_ERRORS, _ERROR_BUCKETS) + (
    "SELECT line_id, file_id, line_no, ms // 2000 AS bucket, message FROM me "
    "WHERE ms IS NOT NULL AND ms // 2000 = (SELECT bucket FROM eb ORDER BY match_count DESC, bucket LIMIT 1)"
)

LOG_VOLUME_BY_FILE = _with(_VISIBLE) + (
    "SELECT file_id, any_value(path) AS path, count(*) AS line_count, count(*) FILTER (WHERE lv <> '') AS parsed_count, "
    "count(*) FILTER (WHERE lv = 'ERROR') AS error_count, "
    f"count(*) FILTER (WHERE lv <> '' AND regexp_matches(msg, '{_PATTERN}')) AS match_count FROM ("
    f"SELECT file_id, path, regexp_extract(line, '{_LEVEL}', 1) AS lv, regexp_extract(line, '{_LEVEL}', 2) AS msg "
    "FROM visible) GROUP BY file_id"
)

LEVEL_COUNTS_BY_HOST = _with(_VISIBLE, _LEVEL_CTE) + (
    "SELECT f.host, lvl.level, count(*) AS message_count FROM lvl JOIN log_files f USING (file_id) "
    "GROUP BY f.host, lvl.level"
)

DAILY_LEVEL_COUNTS = _with(_VISIBLE, _LEVEL_CTE) + (
    "SELECT CAST(timezone('UTC', f.arrived_at) AS DATE) AS arrival_date, lvl.level, count(*) AS message_count "
    "FROM lvl JOIN log_files f USING (file_id) GROUP BY 1, 2"
)

ERROR_SHARE_BY_INTERVAL = _with(_VISIBLE, _TIMED_CTE) + (
    f"SELECT bucket, {_label('bucket', '300')} AS interval_start, count(*) AS message_count, "
    "count(*) FILTER (WHERE level = 'ERROR') AS error_count, "
    "count(*) FILTER (WHERE level = 'ERROR') / count(*) AS error_share FROM ("
    f"SELECT level, ({_ms('time_text')}) // 300000 AS bucket FROM timed) WHERE bucket IS NOT NULL GROUP BY bucket"
)

INTERVAL_SWEEP = _with(
    _VISIBLE,
    _TIMED_CTE,
    _MATCHED_TIMED,
    "n AS (SELECT unnest([1, 2, 5, 10, 60, 300, 3600]) AS interval_seconds)",
    "r AS (SELECT interval_seconds, ms // (1000 * interval_seconds) AS bucket, level, count(*) AS c "
    "FROM mt, n WHERE ms IS NOT NULL GROUP BY 1, 2, 3)",
) + (
    "SELECT interval_seconds, count(*) AS report_rows, max(c) AS max_count, sum(c) AS total_count "
    "FROM r GROUP BY interval_seconds"
)

ATTACH_STACK_TRACES = _with(
    _VISIBLE,
    f"d AS (SELECT DISTINCT line_id, file_id, line_no, NULLIF(regexp_extract(line, '{_LEVEL}', 1), '') AS level, "
    "regexp_matches(line, '^[ \\t]+at ') AS is_cont FROM visible)",
    "o AS (SELECT *, last_value(CASE WHEN level IS NOT NULL THEN line_id END IGNORE NULLS) OVER ("
    "PARTITION BY file_id ORDER BY line_no, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS owner "
    "FROM d WHERE level IS NOT NULL OR is_cont)",
) + (
    "SELECT r.line_id, r.file_id, r.line_no, r.level, count(*) AS trace_lines "
    "FROM o JOIN d r ON r.line_id = o.owner AND r.level IS NOT NULL "
    "WHERE o.is_cont AND o.owner IS NOT NULL GROUP BY r.line_id, r.file_id, r.line_no, r.level"
)

_SAVED = (
    "s AS (SELECT c.entry_id, c.run_id, c.part_file, c.line, r.kind, r.status, r.interval_seconds, "
    "string_split_regex(regexp_replace(c.line, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS f "
    "FROM count_lines c LEFT JOIN count_runs r USING (run_id))",
    "p AS (SELECT *, CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS BIGINT) END AS bucket, "
    "CASE WHEN kind = 'by_level' THEN f[2] END AS level, "
    "CASE WHEN regexp_full_match(CASE WHEN kind = 'by_level' THEN f[3] ELSE f[2] END, '[+-]?[0-9]+') "
    "THEN TRY_CAST(CASE WHEN kind = 'by_level' THEN f[3] ELSE f[2] END AS INTEGER) END AS cnt FROM s)",
    "a AS (SELECT *, coalesce(((kind = 'by_level' AND len(f) = 3) OR (kind = 'errors' AND len(f) = 2)) "
    "AND bucket IS NOT NULL AND cnt IS NOT NULL, false) AS accepted FROM p)",
)

RELOAD_SAVED_COUNTS = _with(*_SAVED) + (
    "SELECT entry_id, run_id, kind, bucket, level, CAST(cnt AS BIGINT) AS match_count FROM a WHERE accepted"
)

SAVED_COUNT_REJECTS = _with(*_SAVED) + "SELECT entry_id, run_id, part_file, line FROM a WHERE NOT accepted"

PATTERN_DISTRIBUTION_FROM_SAVED_COUNTS = _with(*_SAVED) + (
    f"SELECT entry_id, run_id, {_label('bucket', 'interval_seconds')} AS interval_start, level, "
    "CAST(cnt AS BIGINT) AS match_count, bucket FROM a "
    "WHERE accepted AND kind = 'by_level' AND status = 'succeeded'"
)

ERROR_INTERVALS_FROM_SAVED_COUNTS = _with(*_SAVED) + (
    f"SELECT entry_id, run_id, CAST(cnt AS BIGINT) AS match_count, {_label('bucket', 'interval_seconds')} "
    "AS interval_start, bucket FROM a WHERE accepted AND kind = 'errors' AND status = 'succeeded'"
)

STALE_SAVED_OUTPUTS = (
    "SELECT c.run_id, r.status, c.part_file, count(*) AS line_count FROM count_lines c "
    "JOIN count_runs r USING (run_id) WHERE r.status <> 'succeeded' GROUP BY c.run_id, r.status, c.part_file"
)

REPORT_BUNDLE = _with(
    _VISIBLE, _TIMED_CTE, _ERROR_CTE, _LEVEL_CTE, _MATCHED_TIMED, _MATCHED_ERRORS, _DISTRIBUTION, _ERROR_BUCKETS
) + (
    "SELECT 'pattern_distribution_skip_bad_times' AS report, count(*) AS row_count FROM dist "
    "UNION ALL SELECT 'error_intervals_skip_bad_times', count(*) FROM eb "
    "UNION ALL SELECT 'level_counts', count(DISTINCT level) FROM lvl "
    f"UNION ALL SELECT 'longest_match_by_level', count(DISTINCT level) FROM lvl "
    f"WHERE regexp_matches(message, '{_PATTERN}')"
)

PATTERN_DISTRIBUTION_BY_HOST = _with(_VISIBLE, _TIMED_CTE, _MATCHED_TIMED) + (
    f"SELECT f.host, {_label('ms // 2000', '2')} AS interval_start, mt.level, count(*) AS match_count, "
    "ms // 2000 AS bucket FROM mt JOIN log_files f USING (file_id) WHERE ms IS NOT NULL "
    "GROUP BY f.host, ms // 2000, mt.level"
)

ERROR_BURSTS = _with(
    _VISIBLE,
    _ERROR_CTE,
    _MATCHED_ERRORS,
    _ERROR_BUCKETS,
    "b AS (SELECT bucket, match_count, bucket - row_number() OVER (ORDER BY bucket) AS run "
    "FROM eb WHERE match_count >= 2)",
) + (
    f"SELECT min(bucket) AS first_bucket, max(bucket) AS last_bucket, {_label('min(bucket)', '2')} AS start, "
    f"{_label('max(bucket) + 1', '2')} AS \"end\", count(*) AS intervals, sum(match_count) AS error_count, "
    "max(match_count) AS peak_count FROM b GROUP BY run"
)

_TEMPLATE = (
    "array_to_string(list_transform(list_filter(regexp_split_to_array(message, '[ \\t]+'), "
    "lambda w: w <> ''), lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), ' ')"
)
_RECORDS = "rec AS (SELECT DISTINCT line_id, file_id, level, message FROM lvl)"

MATCHED_STRING_TRACE = (
    _with(_VISIBLE, _LEVEL_CTE, _RECORDS)
    + "SELECT matched_text, count(*) AS line_count, count(DISTINCT host) AS host_count, "
    "count(*) FILTER (level = 'ERROR') AS error_count FROM (SELECT level, file_id, "
    f"unnest(list_distinct(regexp_extract_all(message, '{_PATTERN}', 0))) AS matched_text FROM rec) "
    "JOIN log_files USING (file_id) GROUP BY 1"
)

MESSAGE_TEMPLATES = (
    _with(_VISIBLE, _LEVEL_CTE, _RECORDS)
    + f"SELECT level, {_TEMPLATE} AS template, "
    "count(*) AS message_count, count(DISTINCT host) AS host_count, min(log_date) AS first_date, "
    "max(log_date) AS last_date FROM rec JOIN log_files USING (file_id) LEFT JOIN file_dates USING (file_id) "
    "GROUP BY 1, 2"
)

MATCHING_ERROR_CONTEXT = (
    _with(
        _VISIBLE,
        _ERROR_CTE,
        _MATCHED_ERRORS,
        "p AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no, line_id) AS place "
        "FROM (SELECT DISTINCT line_id, file_id, line_no, line FROM visible))",
    )
    + "SELECT e.line_id AS error_line_id, p.place - e.place AS position, p.file_id, p.line_id, p.line "
    "FROM p JOIN p e ON p.file_id = e.file_id AND abs(p.place - e.place) <= 5 "
    "WHERE e.line_id IN (SELECT line_id FROM me)"
)

DAILY_INTERVAL_BASELINE = (
    _with(
        _VISIBLE,
        _TIMED_CTE,
        _MATCHED_TIMED,
        "d AS (SELECT log_date, ms // 300000 AS bucket, level, count(*) AS match_count "
        "FROM mt JOIN file_dates USING (file_id) WHERE ms IS NOT NULL GROUP BY ALL)",
        "n AS (SELECT *, (SELECT count(DISTINCT e.log_date) FROM d e WHERE e.log_date BETWEEN d.log_date - 7 "
        "AND d.log_date - 1) AS baseline_days, (SELECT coalesce(sum(e.match_count), 0) FROM d e WHERE e.bucket = d.bucket "
        "AND e.level = d.level AND e.log_date BETWEEN d.log_date - 7 AND d.log_date - 1) AS earlier FROM d)",
    )
    + f"SELECT log_date, bucket, level, {_label('bucket', '300')} AS interval_start, match_count, baseline_days, "
    "CASE WHEN baseline_days > 0 THEN earlier / baseline_days END AS baseline FROM n"
)

_DATED = (
    "dated AS (SELECT file_id, host, CAST(epoch_ms(CAST(log_date AS TIMESTAMP)) AS BIGINT) AS day_ms "
    "FROM log_files JOIN file_dates USING (file_id))"
)
_SESSIONS = (
    _VISIBLE,
    _ERROR_CTE,
    _DATED,
    f"e AS (SELECT DISTINCT line_id, host, day_ms + {_ms('time_text')} AS at_ms, {_TEMPLATE} AS template "
    f"FROM errs JOIN dated USING (file_id) WHERE {_ms('time_text')} IS NOT NULL)",
    "o AS (SELECT *, at_ms - lag(at_ms) OVER (PARTITION BY host ORDER BY at_ms, line_id) <= 60000 AS goes_on FROM e)",
    "s AS (SELECT *, count(*) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY host ORDER BY at_ms, line_id "
    "ROWS UNBOUNDED PRECEDING) AS session FROM o)",
    "t AS (SELECT host, session, template, count(*) AS n, min(at_ms) AS f, max(at_ms) AS l FROM s GROUP BY ALL)",
    "sessions AS (SELECT host, min(f) AS start_ms, max(l) AS end_ms, CAST(sum(n) AS BIGINT) AS error_count, "
    "first(template ORDER BY n DESC, template) AS main_template FROM t GROUP BY host, session)",
)

ERROR_SESSIONS = _with(*_SESSIONS) + "SELECT * FROM sessions"

CROSS_HOST_BURSTS = _with(*_SESSIONS, "c AS (SELECT host, count(*) AS n FROM sessions GROUP BY host)") + (
    "SELECT a.host, b.host, count(*), count(*) FILTER (a.start_ms < b.start_ms), "
    "count(*) FILTER (b.start_ms < a.start_ms), any_value(ca.n), any_value(cb.n) FROM sessions a JOIN sessions b "
    "ON a.host < b.host AND a.start_ms <= b.end_ms + 60000 AND b.start_ms <= a.end_ms + 60000 "
    "JOIN c ca ON ca.host = a.host JOIN c cb ON cb.host = b.host GROUP BY a.host, b.host"
)

_THREAD = _TIMED.replace(rf"\[{_DOT}*\]", rf"(\[{_DOT}*\])")

RARE_MESSAGE_TRANSITIONS = _with(
    _VISIBLE,
    _TIMED_CTE,
    f"r AS (SELECT DISTINCT line_id, file_id, line_no, regexp_extract(line, '{_THREAD}', 2) AS thread, level, "
    f"{_TEMPLATE} AS template FROM timed)",
    "n AS (SELECT line_id, level, template, lead(level) OVER w AS next_level, lead(template) OVER w AS next_template "
    "FROM r WINDOW w AS (PARTITION BY file_id, thread ORDER BY line_no, line_id))",
    "p AS (SELECT level, template, next_level, next_template, count(*) AS pair_count, min(line_id) AS line_id "
    "FROM n WHERE next_level IS NOT NULL GROUP BY ALL)",
    "q AS (SELECT *, sum(pair_count) OVER (PARTITION BY level, template) AS from_count FROM p)",
) + (
    "SELECT level, template, next_level, next_template, pair_count, CAST(from_count AS BIGINT), line_id "
    "FROM q WHERE pair_count * 50 <= from_count"
)

MERGED_LOG_TIMELINE = _with(
    _VISIBLE,
    _DATED,
    f"l AS (SELECT DISTINCT line_id, file_id, line_no, line, host, day_ms, {_ms('line')} AS ms "
    "FROM visible JOIN dated USING (file_id))",
    "m AS (SELECT *, day_ms + coalesce(last_value(ms IGNORE NULLS) OVER (PARTITION BY file_id "
    "ORDER BY line_no, line_id ROWS UNBOUNDED PRECEDING), 0) AS at_ms FROM l)",
) + (
    "SELECT row_number() OVER (ORDER BY at_ms, file_id, line_no, line_id) AS position, at_ms, host, file_id, "
    "line_id, line FROM m"
)

_SURPRISE = "CASE WHEN {0} > 0 THEN {0} * ln({0} * total / ({1} * m)) ELSE 0 END"

# Every day is tried for every kind of message; all counts are doubles.
MESSAGE_RATE_CHANGES = _with(
    _VISIBLE,
    _LEVEL_CTE,
    _RECORDS,
    f"d AS (SELECT log_date, level, {_TEMPLATE} AS template, count(*) AS n FROM rec JOIN file_dates USING (file_id) GROUP BY ALL)",
    "days AS (SELECT log_date AS day, CAST(sum(sum(n)) OVER (ORDER BY log_date) - sum(n) AS DOUBLE) AS before, "
    "CAST(sum(sum(n)) OVER () AS DOUBLE) AS total FROM d GROUP BY log_date)",
    "k AS (SELECT level, template, day, CAST(coalesce(sum(n) FILTER (log_date < day), 0) AS DOUBLE) AS a, "
    "CAST(sum(n) AS DOUBLE) AS m, before AS pa, total - before AS pb, total FROM d CROSS JOIN days WHERE before > 0 "
    "GROUP BY level, template, day, before, total)",
    f"s AS (SELECT *, 2 * ({_SURPRISE.format('a', 'pa')} + {_SURPRISE.format('(m - a)', 'pb')}) AS score FROM k)",
    "b AS (SELECT *, max(score) OVER (PARTITION BY level, template) AS best FROM s)",
) + (
    "SELECT level, template, day, a / pa, (m - a) / pb, CAST(m AS BIGINT), score FROM b WHERE best - score < 0.000001 "
    "QUALIFY row_number() OVER (PARTITION BY level, template ORDER BY day) = 1"
)
