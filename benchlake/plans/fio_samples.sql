-- Timestamped fio IOPS and latency samples, dated by each log's paired report.
WITH reports AS (
    SELECT DISTINCT path, content FROM archive_docs
    WHERE starts_with(regexp_extract(path, '[^/]*$'), 'json_output.')
      AND regexp_extract(path, '([^/]*)/[^/]*$', 1) NOT IN ('write', 'seq', 'rand')
), usable AS (
    SELECT path,
        json_extract(content::JSON, '$.timestamp_ms')::BIGINT AS timestamp_ms,
        TRY_CAST(regexp_replace(json_extract_string(content::JSON, '$."global options".runtime'), 'S$', '') AS INTEGER) AS runtime_s
    FROM reports
    WHERE trim(content, E' \t\n\r') <> ''
      AND NOT contains(content, 'Cannot send after transport endpoint shutdown')
      AND json_valid(content)
), lines AS (
    SELECT DISTINCT test_id, path, line FROM fio_log_lines
), logs AS (
    SELECT test_id, path, line,
        regexp_extract(path, '^[^/]*/(.*)/[^/]*$', 1) AS cell_dir,
        regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
        regexp_extract(regexp_extract(path, '[^/]*$'), '^output\.([0-9]+)\.([^_]+)_([^.]+)\.([0-9]+)\.log$',
                       ['thread', 'host', 'metric', 'job']) AS m
    FROM lines
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^output\.[0-9]+\.[^_]+_[^.]+\.[0-9]+\.log$')
), fields AS (
    SELECT *, string_split(line, ',') AS f FROM logs WHERE m.metric IN ('iops', 'lat')
), parsed AS (
    SELECT test_id, cell_dir, folder, m,
        TRY_CAST(CASE WHEN regexp_matches(trim(f[1]), '^[+-]?[0-9]+$') THEN trim(f[1]) END AS BIGINT) AS offset_ms,
        TRY_CAST(CASE WHEN regexp_matches(trim(f[2]), '^[+-]?[0-9]+$') THEN trim(f[2]) END AS BIGINT) AS value,
        TRY_CAST(CASE WHEN regexp_matches(trim(f[3]), '^[+-]?[0-9]+$') THEN trim(f[3]) END AS INTEGER) AS direction
    FROM fields
)
SELECT p.test_id, p.cell_dir, p.m.host AS host, p.m.thread::INTEGER AS thread, p.m.metric AS metric,
    p.m.job::INTEGER AS job, p.offset_ms, p.value, p.direction,
    make_timestamp((r.timestamp_ms - r.runtime_s * 1000 + p.offset_ms) * 1000) AS ts
FROM parsed p
JOIN usable r ON r.path = p.folder || '/json_output.' || p.m.thread || '.' || p.m.host
WHERE p.offset_ms IS NOT NULL AND p.value IS NOT NULL AND p.direction IS NOT NULL
