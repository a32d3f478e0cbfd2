-- One row per saved OSD counter snapshot and numeric counter, keys joined with '.'.
WITH files AS (
    SELECT DISTINCT path, test_id, content FROM perf_snapshots
    WHERE json_valid(content) AND json_type(content::JSON) = 'ARRAY'
), polls AS (
    SELECT test_id, unnest(from_json(content::JSON, '["JSON"]')) AS e FROM files
), typed AS (
    SELECT test_id,
        strptime(json_extract_string(e, '$._source.date'), '%Y-%m-%dT%H:%M:%S.%fZ') AS ts,
        json_extract_string(e, '$._source.hostname') AS host,
        TRY_CAST(json_extract_string(e, '$._source.osd_id') AS INTEGER) AS osd_id,
        json_extract(e, '$._source.data') AS data
    FROM polls
)
SELECT test_id, ts, host, osd_id, substr(t.fullkey, 3) AS counter, t.atom::DOUBLE AS value
FROM typed, json_tree(typed.data) AS t
WHERE t.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT contains(t.fullkey, '[')
