-- rados bench JSON results with their integer average IOPS, dated by file time.
WITH results AS (
    SELECT DISTINCT test_id, path, modified, content FROM archive_docs
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^json_output\.[0-9]+\..+$')
      AND regexp_extract(path, '([^/]*)/[^/]*$', 1) IN ('write', 'seq', 'rand')
), objects AS (
    SELECT *, content::JSON AS j FROM results
    WHERE json_valid(content) AND json_type(content::JSON) = 'OBJECT'
), typed AS (
    SELECT test_id,
        regexp_extract(path, '^[^/]*/(.*)/[^/]*/[^/]*$', 1) AS cell_dir,
        regexp_extract(path, '([^/]*)/[^/]*$', 1) AS phase,
        regexp_extract(regexp_extract(path, '[^/]*$'), '^json_output\.[0-9]+\.(.+)$', 1) AS host,
        regexp_extract(regexp_extract(path, '[^/]*$'), '^json_output\.([0-9]+)\.', 1)::INTEGER AS instance,
        modified AS ts,
        CASE
            WHEN json_type(j, '$."Average IOPS"') IN ('UBIGINT', 'BIGINT') THEN json_extract(j, '$."Average IOPS"')::BIGINT
            WHEN json_type(j, '$."Average IOPS"') = 'VARCHAR'
                 AND regexp_matches(json_extract_string(j, '$."Average IOPS"'), '^[+-]?[0-9]+$')
                THEN json_extract_string(j, '$."Average IOPS"')::BIGINT
        END AS average_iops,
        content AS result_json
    FROM objects
)
SELECT * FROM typed WHERE average_iops IS NOT NULL
