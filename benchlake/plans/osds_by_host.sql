-- OSD ids living on each host of each run.
WITH maps AS (
    SELECT DISTINCT test_id, path, content FROM archive_docs
    WHERE regexp_extract(path, '[^/]*$') = 'host_map.json'
      AND json_valid(content) AND json_type(content::JSON) = 'OBJECT'
), hosts AS (
    SELECT test_id, content::JSON AS j, unnest(json_keys(content::JSON)) AS host FROM maps
), children AS (
    SELECT test_id, host, json_extract(j, '$."' || host || '".children') AS c FROM hosts
), items AS (
    SELECT test_id, host, c, unnest(range(coalesce(CASE WHEN json_type(c) = 'ARRAY' THEN json_array_length(c) END, 0)::BIGINT)) AS pos
    FROM children
), osds AS (
    SELECT DISTINCT test_id, host, json_extract_string(c, '$[' || pos || '].service_id')::INTEGER AS id FROM items
    WHERE json_extract_string(c, '$[' || pos || '].service_type') = 'osd'
      AND regexp_matches(json_extract_string(c, '$[' || pos || '].service_id'), '^[+-]?[0-9]+$')
)
SELECT test_id, host, list(id ORDER BY id) AS osd_ids, count(*)::INTEGER AS osd_count FROM osds GROUP BY test_id, host
