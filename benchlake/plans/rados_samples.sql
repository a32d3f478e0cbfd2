-- Per-second rados bench samples; wall-clock time comes from the first periodic marker line.
WITH lines AS (
    SELECT DISTINCT test_id, path, line_no, line FROM rados_log_lines
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^output\.[0-9]+\..+$')
      AND regexp_extract(path, '([^/]*)/[^/]*$', 1) IN ('write', 'seq', 'rand')
), ends AS (
    SELECT path, min(line_no) AS end_no FROM lines WHERE starts_with(line, 'Total time run:') GROUP BY path
), kept AS (
    SELECT l.* FROM lines l LEFT JOIN ends e ON l.path = e.path WHERE e.end_no IS NULL OR l.line_no < e.end_no
), markers AS (
    SELECT path, arg_min(substr(line, 1, 26), line_no) AS marker FROM kept
    WHERE regexp_matches(line, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6} min lat:')
    GROUP BY path
), data AS (
    SELECT k.*, regexp_split_to_array(trim(k.line, E' \t\r\n'), '\s+') AS tok FROM kept k
), samples AS (
    SELECT d.test_id, d.path, tok,
        strptime(m.marker || ' +0000', '%Y-%m-%d %H:%M:%S.%f %z') - INTERVAL 20 SECOND AS start
    FROM data d JOIN markers m ON d.path = m.path
    WHERE len(tok) = 8 AND regexp_matches(tok[1], '^[+-]?[0-9]+$')
), num AS (
    SELECT *, list_transform(tok[2:8], lambda x: CASE
        WHEN x = '-' THEN 0.0
        WHEN regexp_matches(x, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN x::DOUBLE
    END) AS v
    FROM samples
)
SELECT test_id,
    regexp_extract(path, '^[^/]*/(.*)/[^/]*/[^/]*$', 1) AS cell_dir,
    regexp_extract(path, '([^/]*)/[^/]*$', 1) AS phase,
    regexp_extract(regexp_extract(path, '[^/]*$'), '^output\.[0-9]+\.(.+)$', 1) AS host,
    regexp_extract(regexp_extract(path, '[^/]*$'), '^output\.([0-9]+)\.', 1)::INTEGER AS instance,
    tok[1]::INTEGER AS sec,
    (start + to_seconds(tok[1]::BIGINT))::TIMESTAMP AS ts,
    v[1] AS cur_ops, v[2] AS started, v[3] AS finished, v[4] AS avg_mb_s, v[5] AS cur_mb_s,
    v[6] AS last_lat_s, v[7] AS avg_lat_s
FROM num
WHERE list_count(v) = 7
