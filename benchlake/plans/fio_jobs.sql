-- One row per job of every usable fio JSON report.
WITH reports AS (
    SELECT DISTINCT test_id, path, content FROM archive_docs
    WHERE starts_with(regexp_extract(path, '[^/]*$'), 'json_output.')
      AND regexp_extract(path, '([^/]*)/[^/]*$', 1) NOT IN ('write', 'seq', 'rand')
), usable AS (
    SELECT test_id, path, content::JSON AS j FROM reports
    WHERE trim(content, E' \t\n\r') <> ''
      AND NOT contains(content, 'Cannot send after transport endpoint shutdown')
      AND json_valid(content)
), jobs AS (
    SELECT test_id, path, j, unnest(range(coalesce(json_array_length(j, '$.jobs'), 0)::BIGINT)) AS job_idx FROM usable
), typed AS (
    SELECT test_id,
        regexp_extract(path, '^[^/]*/(.*)/[^/]*$', 1) AS cell_dir,
        regexp_extract(path, '[^/]*$') AS file,
        job_idx::INTEGER AS job_idx,
        to_timestamp(json_extract(j, '$.timestamp')::DOUBLE) AS ts,
        json_extract_string(j, '$."fio version"') AS fio_version,
        TRY_CAST(regexp_replace(json_extract_string(j, '$."global options".bs'), 'B$', '') AS DOUBLE) / 1024.0 AS bs_kib,
        TRY_CAST(regexp_replace(json_extract_string(j, '$."global options".runtime'), 'S$', '') AS INTEGER) AS runtime_s,
        json_extract_string(j, '$.jobs[' || job_idx || '].jobname') AS jobname,
        TRY_CAST(json_extract(j, '$.jobs[' || job_idx || '].read.iops') AS DOUBLE) AS read_iops,
        TRY_CAST(json_extract(j, '$.jobs[' || job_idx || '].write.iops') AS DOUBLE) AS write_iops
    FROM jobs
)
SELECT *, (coalesce(trunc(read_iops), 0) + coalesce(trunc(write_iops), 0))::BIGINT AS total_iops FROM typed
