-- Per cell, host and metric of host telemetry: count, mean, minimum and maximum.
WITH files AS (
    SELECT DISTINCT test_id, path, line_no, line,
        regexp_extract(path, '^[^/]*/(.*)/tools-default/([^/]*)/([^/]*)/([^/]*)/([^/]*)\.csv$',
                       ['cell_dir', 'host', 'tool', 'dir', 'metric_file']) AS p
    FROM telemetry_lines
    WHERE regexp_matches(path, '^[^/]*/.*/tools-default/[^/]*/[^/]*/[^/]*/[^/]*\.csv$')
), cells AS (
    SELECT *, string_split(replace(regexp_replace(line, '\r$', ''), '"', ''), ',') AS c FROM files
    WHERE p.tool <> 'pidstat'
), headers AS (
    SELECT path, c AS h FROM cells WHERE line_no = 0
), data AS (
    SELECT d.test_id, d.path, d.line_no, d.p, d.c, h.h FROM cells d JOIN headers h ON d.path = h.path
    WHERE d.line_no > 0 AND regexp_matches(trim(d.c[1]), '^[+-]?[0-9]+$')
), exploded AS (
    SELECT test_id, path, line_no, p, h, trim(c[1])::BIGINT AS ts_ms, unnest(c[2:]) AS cell, generate_subscripts(c[2:], 1) AS i
    FROM data
), typed AS (
    SELECT *, CASE WHEN regexp_matches(trim(cell), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN trim(cell)::DOUBLE END AS value
    FROM exploded
), cut AS (
    SELECT *, min(CASE WHEN value IS NULL THEN i END) OVER (PARTITION BY path, line_no) AS first_bad FROM typed
), kept AS (
    SELECT *, h[i + 1] AS header FROM cut WHERE first_bad IS NULL OR i < first_bad
), metrics AS (
    SELECT test_id, p.cell_dir AS cell_dir, p.host AS host, p.tool AS tool, p.metric_file AS metric_file,
        make_timestamp(ts_ms * 1000) AS ts,
        CASE
            WHEN contains(header, '-read') THEN replace(header, '-read', '')
            WHEN contains(header, '-write') THEN replace(header, '-write', '')
            WHEN contains(header, '-tx') THEN replace(header, '-tx', '')
            WHEN contains(header, '-rx') THEN replace(header, '-rx', '')
            ELSE header
        END AS metric_stat,
        CASE
            WHEN contains(header, '-read') THEN 'read'
            WHEN contains(header, '-write') THEN 'write'
            WHEN contains(header, '-tx') THEN 'transmit'
            WHEN contains(header, '-rx') THEN 'receive'
        END AS direction,
        value
    FROM kept
)
SELECT test_id, cell_dir, host, tool, metric_file, metric_stat, direction,
    count(*) AS samples, avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
FROM metrics GROUP BY test_id, cell_dir, host, tool, metric_file, metric_stat, direction
