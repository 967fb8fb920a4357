"""Reference SQL for the log and corpus jobs, as plain DuckDB queries.

Each constant states, over views named after the input tables, what one job
returns. The test-suite runs them with DuckDB and compares the rows with the
Spark jobs'. DuckDB has no SHA-512, so hash columns are left out and checked
against ``hashlib`` instead.
"""

# Distinct lines that become executions: four comma fields, a non-empty
# pattern and subject in padded standard base64, both decoding to valid UTF-8.
EXECUTIONS_CTE = """
WITH lines AS (SELECT DISTINCT file_name, line_no, value FROM regex_log),
cand AS (
  SELECT file_name, line_no, value, string_split(value, ',') AS f FROM lines
  WHERE starts_with(value, 'RegExp') AND length(value) - length(replace(value, ',', '')) >= 3),
parsed AS (
  SELECT file_name, line_no, value, f[1] AS source, nullif(f[2], '') AS p64,
         nullif(f[3], '') AS s64, nullif(f[4], '') AS flags_field
  FROM cand WHERE len(f) = 4),
b64 AS (
  SELECT *, p64 IS NOT NULL AND length(p64) % 4 = 0
              AND regexp_full_match(p64, '[A-Za-z0-9+/]*={0,2}') AS p_ok,
            s64 IS NULL OR (length(s64) % 4 = 0
              AND regexp_full_match(s64, '[A-Za-z0-9+/]*={0,2}')) AS s_ok
  FROM parsed),
decoded AS (
  SELECT file_name, line_no, value, source, coalesce(flags_field, '') AS flags,
         from_base64(p64) AS pattern_bytes, from_base64(s64) AS subject_bytes
  FROM b64 WHERE p64 IS NOT NULL AND s64 IS NOT NULL AND p_ok AND s_ok),
texts AS (
  SELECT *, try(decode(pattern_bytes)) AS pattern, try(decode(subject_bytes)) AS subject
  FROM decoded),
execs AS (
  SELECT file_name, line_no, source, pattern, subject, flags FROM texts
  WHERE pattern IS NOT NULL AND subject IS NOT NULL)
"""

LOG_SCAN_SQL = EXECUTIONS_CTE + "SELECT file_name, line_no, value FROM cand"

LOG_PARSE_SQL = EXECUTIONS_CTE + """
SELECT file_name, line_no, source, p64 AS pattern_base64, s64 AS subject_base64,
       flags_field AS flags
FROM parsed WHERE p64 IS NOT NULL"""

PAYLOAD_DECODE_SQL = EXECUTIONS_CTE + """
SELECT file_name, line_no, pattern_bytes, subject_bytes, flags FROM decoded"""

UTF8_CLEAN_SQL = EXECUTIONS_CTE + "SELECT file_name, line_no, pattern, subject, flags FROM execs"

PATTERN_COUNTS_SQL = EXECUTIONS_CTE + """
SELECT pattern, flags, count(*)::BIGINT AS count FROM execs GROUP BY pattern, flags"""

PATTERN_VIEW_SQL = PATTERN_COUNTS_SQL

SUBJECT_COUNTS_SQL = EXECUTIONS_CTE + """
SELECT pattern, flags, subject, count(*)::BIGINT AS count FROM execs
GROUP BY pattern, flags, subject"""

SUBJECT_VIEW_SQL = SUBJECT_COUNTS_SQL

CORPUS_BUILD_SQL = EXECUTIONS_CTE + """,
pairs AS (SELECT pattern, flags, subject, count(*)::BIGINT AS count FROM execs
          GROUP BY pattern, flags, subject)
SELECT pattern, flags, subject, count,
       (sum(count) OVER (PARTITION BY pattern, flags))::BIGINT AS pattern_count
FROM pairs"""

CORPUS_STATS_SQL = EXECUTIONS_CTE + """
SELECT (SELECT count(*) FROM (SELECT DISTINCT pattern, flags FROM execs))::BIGINT AS patterns,
       (SELECT count(*) FROM (SELECT DISTINCT pattern, flags, subject FROM execs))::BIGINT
         AS subjects"""

LOG_REJECTS_SQL = EXECUTIONS_CTE + """,
reasons AS (
  SELECT c.file_name, c.line_no, c.value,
    CASE WHEN len(c.f) <> 4 THEN 'field_count'
         WHEN b.p64 IS NULL THEN 'no_pattern'
         WHEN NOT (b.p_ok AND b.s_ok) THEN 'bad_base64'
         WHEN EXISTS (FROM unnest([b.p64, b.s64]) p(x) WHERE x IS NOT NULL
                      AND try(decode(from_base64(x))) IS NULL
                      AND NOT regexp_matches(hex(try(from_base64(x))), '^(..)*(ED[AB]|E0[89])'))
         THEN 'invalid_utf8' END AS reject_reason
  FROM cand c
  LEFT JOIN b64 b USING (file_name, line_no))
SELECT file_name, line_no, value, reject_reason FROM reasons WHERE reject_reason IS NOT NULL"""

TOP_PATTERNS_SQL = EXECUTIONS_CTE + """,
c AS (SELECT pattern, flags, count(*)::BIGINT AS count FROM execs GROUP BY pattern, flags)
SELECT (row_number() OVER (ORDER BY count DESC, pattern, flags))::INT AS rank,
       pattern, flags, count
FROM c ORDER BY rank LIMIT 100"""

PATTERN_SUBJECT_VARIETY_SQL = EXECUTIONS_CTE + """
SELECT pattern, flags, count(*)::BIGINT AS executions,
       count(DISTINCT subject)::BIGINT AS subjects,
       1 - count(DISTINCT subject) / count(*) AS repeat_share
FROM execs GROUP BY pattern, flags"""

SOURCE_MIX_SQL = EXECUTIONS_CTE + """
SELECT source, count(*)::BIGINT AS executions,
       count(DISTINCT (pattern, flags))::BIGINT AS patterns,
       count(DISTINCT (pattern, flags, subject))::BIGINT AS pairs
FROM execs GROUP BY source"""

FLAG_MIX_SQL = EXECUTIONS_CTE + """,
pf AS (SELECT pattern, flags, count(*) AS n FROM execs GROUP BY pattern, flags),
v AS (SELECT pattern, count(*) AS variants FROM pf GROUP BY pattern)
SELECT flags, count(*)::BIGINT AS patterns, sum(n)::BIGINT AS executions,
       count(*) FILTER (WHERE variants > 1)::BIGINT AS in_all
FROM pf JOIN v USING (pattern) GROUP BY flags"""

SUBJECT_LENGTH_PROFILE_SQL = EXECUTIONS_CTE + """
SELECT pattern, flags, count(*)::BIGINT AS executions,
       min(length(subject))::BIGINT AS min_len, max(length(subject))::BIGINT AS max_len,
       avg(length(subject)) AS avg_len,
       count(*) FILTER (WHERE length(subject) >= 1000)::BIGINT AS long_runs
FROM execs GROUP BY pattern, flags"""

NONASCII_SUBJECTS_SQL = EXECUTIONS_CTE + """,
t AS (SELECT pattern, flags, regexp_matches(subject, '[^\\x00-\\x7F]') AS na,
             regexp_matches(subject, '[\\x{10000}-\\x{10FFFF}]') AS astral FROM execs)
SELECT pattern, flags, count(*)::BIGINT AS executions,
       count(*) FILTER (WHERE na)::BIGINT AS nonascii,
       count(*) FILTER (WHERE astral)::BIGINT AS astral,
       count(*) FILTER (WHERE na) / count(*) AS share
FROM t GROUP BY pattern, flags HAVING count(*) FILTER (WHERE na) > 0"""

PATTERN_REACH_SQL = EXECUTIONS_CTE + """,
lf AS (SELECT file_name, min(context_id) AS context_id, min(host) AS host,
              min(browser_build) AS browser_build FROM log_files GROUP BY file_name),
pfile AS (SELECT DISTINCT pattern, flags, file_name FROM execs)
SELECT pattern, flags, count(*)::BIGINT AS files,
       count(DISTINCT context_id)::BIGINT AS contexts, count(DISTINCT host)::BIGINT AS hosts,
       count(DISTINCT browser_build)::BIGINT AS builds
FROM pfile LEFT JOIN lf USING (file_name) GROUP BY pattern, flags"""

RESHIPPED_LINES_SQL = """
WITH l AS (SELECT file_name, line_no, count(*) AS n FROM regex_log GROUP BY file_name, line_no)
SELECT file_name, count(*)::BIGINT AS lines, sum(n - 1)::BIGINT AS extra_rows,
       min(line_no) AS first_line, max(line_no) AS last_line
FROM l WHERE n > 1 GROUP BY file_name"""

LATE_FILES_SQL = """
WITH f AS (SELECT file_name, min(written_at) AS written_at, min(arrived_at) AS arrived_at
           FROM log_files GROUP BY file_name),
late AS (SELECT *, (epoch_us(arrived_at) - epoch_us(written_at)) AS lag_us FROM f
         WHERE arrived_at IS NOT NULL
           AND epoch_us(arrived_at) - epoch_us(written_at) > 3600000000),
lines AS (SELECT file_name, count(DISTINCT line_no) AS n FROM regex_log GROUP BY file_name)
SELECT l.file_name, l.written_at, l.arrived_at, l.lag_us::BIGINT AS lag_us,
       (SELECT count(*) FROM f o WHERE o.file_name <> l.file_name
          AND o.written_at > l.written_at AND o.arrived_at < l.arrived_at)::BIGINT AS overtaken,
       coalesce(lines.n, 0)::BIGINT AS lines
FROM late l LEFT JOIN lines USING (file_name)"""

CORPUS_GROWTH_SQL = EXECUTIONS_CTE + """,
files AS (SELECT DISTINCT file_name FROM regex_log),
arr AS (SELECT file_name, min(arrived_at) AS a FROM log_files GROUP BY file_name),
ord AS (SELECT file_name, row_number() OVER (ORDER BY a IS NULL, a, file_name) AS r
        FROM files LEFT JOIN arr USING (file_name)),
pf AS (SELECT pattern, flags, min(r) AS r FROM execs JOIN ord USING (file_name)
       GROUP BY pattern, flags),
ps AS (SELECT pattern, flags, subject, min(r) AS r FROM execs JOIN ord USING (file_name)
       GROUP BY pattern, flags, subject),
per AS (SELECT ord.file_name, ord.r,
          (SELECT count(*) FROM pf WHERE pf.r = ord.r) AS np,
          (SELECT count(*) FROM ps WHERE ps.r = ord.r) AS ns FROM ord)
SELECT file_name, r::BIGINT AS arrival_rank, np::BIGINT AS new_patterns, ns::BIGINT AS new_pairs,
       (sum(np) OVER (ORDER BY r))::BIGINT AS total_patterns,
       (sum(ns) OVER (ORDER BY r))::BIGINT AS total_pairs
FROM per"""

FILE_INGEST_STATS_SQL = LOG_REJECTS_SQL.replace(
    "SELECT file_name, line_no, value, reject_reason FROM reasons WHERE reject_reason IS NOT NULL",
    """,
rows_per AS (SELECT file_name, line_no, count(*) AS n FROM regex_log GROUP BY file_name, line_no),
lf AS (SELECT file_name, min(context_id) AS context_id, min(arrived_at) AS arrived_at
       FROM log_files GROUP BY file_name),
per AS (
  SELECT r.file_name, count(*) AS lines,
         count(c.line_no) AS candidates,
         count(e.line_no) AS executions,
         count(x.line_no) AS rejects,
         sum(r.n - 1) AS repeated
  FROM rows_per r
  LEFT JOIN cand c USING (file_name, line_no)
  LEFT JOIN execs e USING (file_name, line_no)
  LEFT JOIN (SELECT * FROM reasons WHERE reject_reason IS NOT NULL) x USING (file_name, line_no)
  GROUP BY r.file_name)
SELECT file_name, lines::BIGINT AS lines, candidates::BIGINT AS candidates,
       executions::BIGINT AS executions, rejects::BIGINT AS rejects,
       (candidates - executions - rejects)::BIGINT AS dropped, repeated::BIGINT AS repeated,
       context_id, arrived_at
FROM per LEFT JOIN lf USING (file_name)""")

REJECT_SUMMARY_SQL = LOG_REJECTS_SQL.replace(
    "SELECT file_name, line_no, value, reject_reason FROM reasons WHERE reject_reason IS NOT NULL",
    """
SELECT reject_reason, count(*)::BIGINT AS lines, count(DISTINCT file_name)::BIGINT AS files,
       arg_min(value, (file_name, line_no)) AS example
FROM reasons WHERE reject_reason IS NOT NULL GROUP BY reject_reason""")

LOG_RECHUNK_SQL = """
WITH l AS (SELECT DISTINCT file_name, line_no, value FROM regex_log),
r AS (SELECT value, row_number() OVER (ORDER BY file_name, line_no) AS rk FROM l)
SELECT ((rk - 1) // 10000)::BIGINT AS chunk_no, ((rk - 1) % 10000 + 1)::BIGINT AS position, value
FROM r"""

# Current = executions of files that arrived before the split instant.
_SPLIT_CTE = EXECUTIONS_CTE + """,
arr AS (SELECT file_name, min(arrived_at) AS a FROM log_files GROUP BY file_name),
tagged AS (SELECT e.*, coalesce(arr.a < TIMESTAMPTZ '2026-09-21 00:00:00+00', false) AS cur
           FROM execs e LEFT JOIN arr USING (file_name))
"""

PATTERN_UPSERT_SQL = _SPLIT_CTE + """
SELECT pattern, flags, count(*)::BIGINT AS count, bool_or(cur) AS in_current
FROM tagged GROUP BY pattern, flags"""

SUBJECT_UPSERT_SQL = _SPLIT_CTE + """
SELECT pattern, flags, subject, count(*)::BIGINT AS count, bool_or(cur) AS in_current
FROM tagged GROUP BY pattern, flags, subject"""

CORPUS_VALIDATE_SQL = """
WITH r AS (SELECT 'recorded_outcomes' AS table_name, 'duplicate_case' AS rule, sum(n) AS n
           FROM (SELECT count(*) AS n FROM recorded_outcomes
                 GROUP BY engine_id, pattern, coalesce(flags, ''), subject HAVING count(*) > 1)
           UNION ALL
           SELECT 'recorded_outcomes', 'unknown_engine', count(*) FROM recorded_outcomes
           WHERE engine_id NOT IN (SELECT engine_id FROM engines)
           UNION ALL
           SELECT 'log_files', 'duplicate_file', sum(n)
           FROM (SELECT count(*) AS n FROM log_files GROUP BY file_name HAVING count(*) > 1)
           UNION ALL
           SELECT 'log_files', 'missing_file', count(*) FROM log_files
           WHERE file_name NOT IN (SELECT file_name FROM regex_log)
           UNION ALL
           SELECT 'regex_log', 'unlisted_file', count(*) FROM regex_log
           WHERE file_name NOT IN (SELECT file_name FROM log_files)
           UNION ALL
           SELECT 'regex_log', 'repeated_line', sum(n - 1)
           FROM (SELECT count(*) AS n FROM regex_log GROUP BY file_name, line_no)
           UNION ALL
           SELECT 'class_requests', 'unknown_engine', count(*) FROM class_requests
           WHERE engine_id IS NOT NULL
             AND engine_id NOT IN (SELECT engine_id FROM engines WHERE runnable))
SELECT table_name, rule, n::BIGINT AS n FROM r WHERE n > 0"""

# The recorded baseline of every engine: per case the latest row, then the
# highest record id; ``records`` counts the case's rows.
RECORDED_BASELINE_CTE = """
WITH ro AS (SELECT *, coalesce(flags, '') AS f FROM recorded_outcomes),
base AS (
  SELECT engine_id, pattern, f AS flags, subject, is_match, captured, error, duration_us,
         recorded_at, records FROM (
    SELECT *, row_number() OVER (PARTITION BY engine_id, pattern, f, subject
                                 ORDER BY recorded_at DESC, record_id DESC) AS rn,
              count(*) OVER (PARTITION BY engine_id, pattern, f, subject) AS records
    FROM ro) WHERE rn = 1)
"""

_DEVIATES = """(a.is_match IS DISTINCT FROM b.is_match OR a.captured IS DISTINCT FROM b.captured
  OR (a.error IS NULL) <> (b.error IS NULL))"""

_PAIR_CTE = RECORDED_BASELINE_CTE + """,
cmp AS (
  SELECT a.pattern, a.flags, a.subject,
         a.is_match AS a_is_match, b.is_match AS b_is_match, a.captured AS a_captured,
         b.captured AS b_captured, a.error AS a_error, b.error AS b_error,
         a.duration_us AS a_duration_us, b.duration_us AS b_duration_us,
         """ + _DEVIATES + """ AS deviates
  FROM base a JOIN base b USING (pattern, flags, subject)
  WHERE a.engine_id = 'arex-12.1' AND b.engine_id = 'arex-13.0')
"""

RECORDED_IMPORT_SQL = RECORDED_BASELINE_CTE + """
SELECT engine_id, pattern, flags, subject, is_match, captured, error, duration_us, recorded_at,
       records::BIGINT AS records
FROM base WHERE engine_id IN (SELECT engine_id FROM engines)"""

SLOW_CASES_SQL = RECORDED_BASELINE_CTE + """
SELECT engine_id, pattern, flags, subject, duration_us, error FROM base
WHERE duration_us > 500000"""

VERIFY_VERDICT_SQL = _PAIR_CTE + """
SELECT count(*)::BIGINT AS checked, count(*) FILTER (WHERE deviates)::BIGINT AS deviations,
       count(*) FILTER (WHERE a_error = 'timeout' OR b_error = 'timeout')::BIGINT AS timeouts,
       count(*) FILTER (WHERE deviates) = 0 AS passed
FROM cmp"""

DEVIATION_BY_PATTERN_SQL = _PAIR_CTE + """
SELECT pattern, flags, count(*)::BIGINT AS shared,
       count(*) FILTER (WHERE deviates)::BIGINT AS deviations,
       count(*) FILTER (WHERE a_is_match IS DISTINCT FROM b_is_match)::BIGINT AS match_changes,
       count(*) FILTER (WHERE (a_error IS NULL) <> (b_error IS NULL))::BIGINT AS error_changes
FROM cmp GROUP BY pattern, flags HAVING count(*) FILTER (WHERE deviates) > 0"""

TEXT_SHRINK_SQL = """
SELECT record_id,
  CASE WHEN length(pattern) >= 80 AND length(pattern) >= 2
       THEN left(pattern, 40) || ' ... ' || (length(pattern) - 80) || ' chars ... '
            || right(pattern, 40) ELSE pattern END AS pattern_short,
  CASE WHEN length(subject) >= 80 AND length(subject) >= 2
       THEN left(subject, 40) || ' ... ' || (length(subject) - 80) || ' chars ... '
            || right(subject, 40) ELSE subject END AS subject_short
FROM recorded_outcomes"""

DEVIATION_VIEW_SQL = _PAIR_CTE + """
SELECT
  CASE WHEN length(pattern) >= 80 THEN left(pattern, 40) || ' ... ' || (length(pattern) - 80)
       || ' chars ... ' || right(pattern, 40) ELSE pattern END AS pattern,
  flags,
  CASE WHEN length(subject) >= 80 THEN left(subject, 40) || ' ... ' || (length(subject) - 80)
       || ' chars ... ' || right(subject, 40) ELSE subject END AS subject,
  (SELECT label FROM engines WHERE engine_id = 'arex-12.1') AS a_label, a_duration_us,
  a_is_match, a_captured, a_error,
  (SELECT label FROM engines WHERE engine_id = 'arex-13.0') AS b_label, b_duration_us,
  b_is_match, b_captured, b_error
FROM cmp WHERE deviates"""

ENGINE_ERROR_RATES_SQL = RECORDED_BASELINE_CTE + """
SELECT engine_id, count(*)::BIGINT AS cases,
       count(error)::BIGINT AS errors,
       count(*) FILTER (WHERE error = 'timeout')::BIGINT AS timeouts,
       count(*) FILTER (WHERE error IS NOT NULL AND is_match IS NOT NULL)::BIGINT AS partial,
       count(error) / count(*) AS error_share
FROM base GROUP BY engine_id"""

ENGINE_AGREEMENT_MATRIX_SQL = RECORDED_BASELINE_CTE + """,
rb AS (SELECT base.*, e.shape FROM base JOIN engines e USING (engine_id) WHERE NOT e.runnable)
SELECT a.engine_id AS a, b.engine_id AS b, count(*)::BIGINT AS shared,
       count(*) FILTER (WHERE """ + _DEVIATES + """)::BIGINT AS deviations,
       1 - count(*) FILTER (WHERE """ + _DEVIATES + """) / count(*) AS agreement
FROM rb a JOIN rb b USING (shape, pattern, flags, subject)
WHERE a.engine_id < b.engine_id GROUP BY a.engine_id, b.engine_id"""

RECORDED_CONFLICTS_SQL = """
WITH ro AS (SELECT *, coalesce(flags, '') AS f FROM recorded_outcomes)
SELECT engine_id, pattern, f AS flags, subject, count(*)::BIGINT AS records,
       count(DISTINCT (is_match, captured, error IS NULL))::BIGINT AS outcomes,
       min(recorded_at) AS first_at, max(recorded_at) AS last_at
FROM ro GROUP BY engine_id, pattern, f, subject
HAVING count(DISTINCT (is_match, captured, error IS NULL)) > 1"""

SLOWEST_PATTERNS_SQL = RECORDED_BASELINE_CTE + """,
per AS (SELECT engine_id, pattern, flags, sum(duration_us) AS total_us, count(*) AS cases,
               max(duration_us) AS max_us FROM base GROUP BY engine_id, pattern, flags),
r AS (SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY total_us DESC, pattern, flags)
              AS rank FROM per)
SELECT engine_id, rank::INT AS rank, pattern, flags, total_us::BIGINT AS total_us,
       cases::BIGINT AS cases, max_us FROM r WHERE rank <= 10"""

TIMEOUT_CASES_SQL = RECORDED_BASELINE_CTE + """
SELECT pattern, flags, subject,
       count(*) FILTER (WHERE error = 'timeout')::BIGINT AS timed_out,
       count(*) FILTER (WHERE error IS NULL)::BIGINT AS finished, max(duration_us) AS max_us
FROM base GROUP BY pattern, flags, subject
HAVING count(*) FILTER (WHERE error = 'timeout') > 0 AND count(*) FILTER (WHERE error IS NULL) > 0"""

CAPTURE_ALIGN_SQL = RECORDED_BASELINE_CTE + """
SELECT a.pattern, a.flags, a.subject, a.captured AS a_captured, b.captured AS b_captured,
       CASE WHEN a.captured IS NOT NULL AND b.captured IS NOT NULL
             AND len(b.captured) = len(a.captured) + 1 THEN b.captured[2:]
            ELSE b.captured END AS aligned
FROM base a JOIN base b USING (pattern, flags, subject)
WHERE a.engine_id = 'arex-13.0' AND b.engine_id = 'esx-9.4'"""

REPLAY_BUILD_SQL = RECORDED_BASELINE_CTE + """
SELECT engine_id, pattern, flags, subject, is_match, captured FROM base
WHERE error IS NULL AND engine_id IN (SELECT engine_id FROM engines)"""

BASELINE_COVERAGE_SQL = EXECUTIONS_CTE + """,
pairs AS (SELECT pattern, flags, subject, count(*) AS n FROM execs
          GROUP BY pattern, flags, subject),
ro AS (SELECT DISTINCT engine_id, pattern, coalesce(flags, '') AS flags, subject
       FROM recorded_outcomes),
cov AS (SELECT engine_id, count(*) AS covered, sum(n) AS ex FROM ro
        JOIN pairs USING (pattern, flags, subject) GROUP BY engine_id)
SELECT e.engine_id, (SELECT count(*) FROM pairs)::BIGINT AS pairs,
       coalesce(covered, 0)::BIGINT AS covered, coalesce(ex, 0)::BIGINT AS executions_covered,
       CASE WHEN (SELECT count(*) FROM pairs) > 0
            THEN coalesce(covered, 0) / (SELECT count(*) FROM pairs) ELSE 0 END AS share
FROM engines e LEFT JOIN cov USING (engine_id)"""

RESULT_VIEW_SQL = EXECUTIONS_CTE + """,
pairs AS (SELECT pattern, flags, subject, count(*) AS n FROM execs
          GROUP BY pattern, flags, subject),
ro AS (SELECT *, coalesce(flags, '') AS f FROM recorded_outcomes),
base AS (
  SELECT * FROM (
    SELECT engine_id, pattern, f AS flags, subject, is_match, captured, error, duration_us,
           row_number() OVER (PARTITION BY engine_id, pattern, f, subject
                              ORDER BY recorded_at DESC, record_id DESC) AS rn
    FROM ro) WHERE rn = 1)
SELECT b.engine_id, e.label, b.pattern, b.flags, b.subject, coalesce(p.n, 0)::BIGINT AS count,
       b.duration_us, b.is_match, b.captured, b.error
FROM base b JOIN engines e USING (engine_id)
LEFT JOIN pairs p USING (pattern, flags, subject)"""

CORPUS_INGEST_INCREMENTAL_SQL = EXECUTIONS_CTE + """,
arr AS (SELECT file_name, min(arrived_at) AS a FROM log_files GROUP BY file_name),
ord AS (SELECT file_name, row_number() OVER (ORDER BY a IS NULL, a, file_name) AS r
        FROM (SELECT DISTINCT file_name FROM regex_log) LEFT JOIN arr USING (file_name)),
pairs AS (SELECT pattern, flags, subject, count(*)::BIGINT AS count,
                 arg_min(file_name, r) AS first_file
          FROM execs JOIN ord USING (file_name) GROUP BY pattern, flags, subject)
SELECT pattern, flags, subject, count,
       (sum(count) OVER (PARTITION BY pattern, flags))::BIGINT AS pattern_count, first_file
FROM pairs"""


SHARED_SUBJECTS_SQL = EXECUTIONS_CTE + """
SELECT subject, length(subject)::INT AS subject_length,
       count(DISTINCT (pattern, flags))::BIGINT AS patterns, count(*)::BIGINT AS executions
FROM execs GROUP BY subject HAVING count(DISTINCT (pattern, flags)) >= 2"""

DURATION_REGRESSIONS_SQL = RECORDED_BASELINE_CTE + """,
rel AS (
  SELECT family, engine_id AS old_engine,
         lead(engine_id) OVER (PARTITION BY family, shape ORDER BY released_at, engine_id)
           AS new_engine
  FROM engines WHERE released_at IS NOT NULL)
SELECT rel.family, rel.old_engine, rel.new_engine, o.pattern, o.flags, o.subject,
       o.duration_us AS old_duration_us, n.duration_us AS new_duration_us,
       n.duration_us / greatest(o.duration_us, 1) AS slowdown,
       o.error AS old_error, n.error AS new_error
FROM rel JOIN base o ON o.engine_id = rel.old_engine
JOIN base n ON n.engine_id = rel.new_engine AND n.pattern = o.pattern AND n.flags = o.flags
  AND n.subject = o.subject
WHERE n.duration_us > o.duration_us * 2.0 AND n.duration_us - o.duration_us >= 1000"""

# One outcome per engine and case: that of the latest run.
_LATEST_CTE = EXECUTIONS_CTE + """,
latest AS (
  SELECT r.*, e.pattern, e.flags, e.subject FROM corpus_runs r JOIN execs e USING (file_name, line_no)
  QUALIFY row_number() OVER (PARTITION BY engine_id, pattern, flags, subject
                             ORDER BY started_at DESC, file_name DESC, line_no DESC) = 1),
pairs AS (SELECT pattern, flags, subject, count(*)::BIGINT AS n FROM execs GROUP BY ALL)"""

REGRESSION_SUITE_SQL = _LATEST_CTE + """,
kinds AS (
  SELECT *, error IS NULL AS clean, list_transform(captured, lambda c: c IS NULL) AS unset
  FROM latest WHERE engine_id = 'arex-13.0')
SELECT pattern, flags, subject, is_match, captured, error,
       count(*) OVER (PARTITION BY pattern, flags, is_match, clean, unset) AS cases
FROM kinds
QUALIFY row_number() OVER (PARTITION BY pattern, flags, is_match, clean, unset
                           ORDER BY length(subject), subject) = 1"""

RELEASE_CHANGES_SQL = _LATEST_CTE + """,
steps AS (
  SELECT l.*, lag(engine_id) OVER w AS previous_id, lag(is_match) OVER w AS previous_is_match,
         lag(captured) OVER w AS previous_captured, lag(error) OVER w AS previous_error
  FROM latest l JOIN engines USING (engine_id) WHERE released_at IS NOT NULL
  WINDOW w AS (PARTITION BY family, pattern, flags, subject ORDER BY released_at, engine_id))
SELECT engine_id, previous_id, pattern, flags, subject, n AS executions, previous_is_match, is_match,
       previous_captured, captured, previous_error, error
FROM steps JOIN pairs USING (pattern, flags, subject)
WHERE previous_id IS NOT NULL AND (is_match IS DISTINCT FROM previous_is_match
  OR captured IS DISTINCT FROM previous_captured OR (error IS NULL) <> (previous_error IS NULL))"""

TRAFFIC_COST_SQL = _LATEST_CTE + """
SELECT a.engine_id AS a, b.engine_id AS b, count(*) AS cases, sum(n)::BIGINT AS executions,
       sum(n * a.duration_us)::BIGINT AS a_us, sum(n * b.duration_us)::BIGINT AS b_us,
       sum(n * b.duration_us) / nullif(sum(n * a.duration_us), 0) AS ratio
FROM latest a JOIN latest b USING (pattern, flags, subject) JOIN pairs USING (pattern, flags, subject)
WHERE a.engine_id < b.engine_id AND a.error IS NULL AND b.error IS NULL GROUP BY ALL"""

LOST_LINES_SQL = """
WITH landed AS (
  SELECT DISTINCT file_name, unnest(range(first_line, first_line + len(string_split(body, chr(10))))) AS line
  FROM log_pieces),
steps AS (
  SELECT file_name, line, lag(line, 1, 0) OVER (PARTITION BY file_name ORDER BY line) AS previous
  FROM landed)
SELECT file_name, previous + 1 AS first_lost, line - 1 AS last_lost, line - previous - 1 AS lines
FROM steps WHERE line > previous + 1"""

TIME_GROWTH_SQL = EXECUTIONS_CTE + """,
latest AS (
  SELECT r.engine_id, e.pattern, e.flags, e.subject,
         arg_max({'us': r.duration_us, 'error': r.error}, (r.started_at, r.file_name, r.line_no)) AS r
  FROM corpus_runs r JOIN execs e USING (file_name, line_no) GROUP BY ALL)
SELECT engine_id, pattern, flags, count(*)::BIGINT AS cases,
       (count(*) FILTER (r.error = 'timeout'))::BIGINT AS timeouts, max(r.us) AS max_us,
       round(regr_slope(ln(greatest(r.us, 1)), ln(length(subject))), 4) AS growth
FROM latest GROUP BY ALL HAVING min(length(subject)) < max(length(subject))"""

PATTERN_SITES_SQL = EXECUTIONS_CTE + """,
visits AS (SELECT file_name, line_no, substr(value, 10) AS site FROM lines WHERE starts_with(value, 'went to: ')),
runs AS (SELECT e.pattern, e.flags, v.site, count(*) AS n FROM execs e
         ASOF LEFT JOIN visits v ON e.file_name = v.file_name AND e.line_no < v.line_no GROUP BY ALL)
SELECT pattern, flags, sum(n)::BIGINT AS executions, count(site)::BIGINT AS sites,
       coalesce(max(n) FILTER (site IS NOT NULL), 0)::BIGINT AS busiest
FROM runs GROUP BY pattern, flags"""
