-- Per cell, direction and second: fio IOPS summed over all clients, threads and jobs.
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
), logs AS (
    SELECT DISTINCT test_id, path, line,
        regexp_extract(path, '^[^/]*/(.*)/[^/]*$', 1) AS cell_dir,
        regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
        regexp_extract(regexp_extract(path, '[^/]*$'), '^output\.([0-9]+)\.([^_]+)_([^.]+)\.([0-9]+)\.log$',
                       ['thread', 'host', 'metric', 'job']) AS m
    FROM fio_log_lines
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^output\.[0-9]+\.[^_]+_iops\.[0-9]+\.log$')
), parsed AS (
    SELECT test_id, path, cell_dir, folder, m, string_split(line, ',') AS f FROM logs
), typed AS (
    SELECT test_id, path, cell_dir, folder, m,
        TRY_CAST(CASE WHEN regexp_matches(trim(f[1]), '^[+-]?[0-9]+$') THEN trim(f[1]) END AS BIGINT) AS offset_ms,
        TRY_CAST(CASE WHEN regexp_matches(trim(f[2]), '^[+-]?[0-9]+$') THEN trim(f[2]) END AS BIGINT) AS value,
        TRY_CAST(CASE WHEN regexp_matches(trim(f[3]), '^[+-]?[0-9]+$') THEN trim(f[3]) END AS INTEGER) AS direction
    FROM parsed
), samples AS (
    SELECT p.*, make_timestamp((r.timestamp_ms - r.runtime_s * 1000 + p.offset_ms) * 1000) AS ts
    FROM typed p JOIN usable r ON r.path = p.folder || '/json_output.' || p.m.thread || '.' || p.m.host
    WHERE p.offset_ms IS NOT NULL AND p.value IS NOT NULL AND p.direction IS NOT NULL
)
SELECT test_id, cell_dir, direction, floor(offset_ms / 1000)::BIGINT AS second,
    sum(value)::BIGINT AS iops, count(DISTINCT path) AS logs, min(ts) AS ts
FROM samples GROUP BY test_id, cell_dir, direction, floor(offset_ms / 1000)::BIGINT
