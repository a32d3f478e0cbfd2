-- One row per host of each run's saved host map, with roles, address and CPU facts.
WITH maps AS (
    SELECT DISTINCT test_id, path, content FROM archive_docs
    WHERE regexp_extract(path, '[^/]*$') = 'host_map.json'
      AND json_valid(content) AND json_type(content::JSON) = 'OBJECT'
), keyed AS (
    SELECT test_id, content::JSON AS j, unnest(json_keys(content::JSON)) AS host FROM maps
), rec AS (
    SELECT test_id, host, json_extract(j, '$."' || host || '"') AS r FROM keyed
), ifaces AS (
    SELECT test_id, host, r, json_keys(r, '$.interfaces') AS names FROM rec
)
SELECT test_id, host,
    coalesce((
        SELECT regexp_replace(json_extract_string(r, '$.interfaces."' || n || '"[0]'), '/.*$', '')
        FROM unnest(names) WITH ORDINALITY AS u(n, o)
        WHERE regexp_replace(n, ':$', '') <> 'lo' AND json_extract_string(r, '$.interfaces."' || n || '"[0]') IS NOT NULL
        ORDER BY o LIMIT 1), 'UNKNOWN') AS ip,
    json_extract_string(r, '$.host_type_list') AS roles,
    (SELECT TRY_CAST(json_extract_string(r, '$.cpu_info."CPU(s)"') AS INTEGER)
        WHERE regexp_matches(json_extract_string(r, '$.cpu_info."CPU(s)"'), '^[+-]?[0-9]+$')) AS cpu_count,
    coalesce((SELECT map_from_entries(list({'k': k, 'v': json_extract_string(r, '$.cpu_info."' || k || '"')}))
        FROM unnest(json_keys(r, '$.cpu_info')) AS u(k)
        WHERE json_type(r, '$.cpu_info."' || k || '"') = 'VARCHAR'), MAP {}) AS cpu_info,
    coalesce((SELECT map_from_entries(list({'k': k, 'v': from_json(json_extract(r, '$.cpu_info."' || k || '"'), '["VARCHAR"]')}))
        FROM unnest(json_keys(r, '$.cpu_info')) AS u(k)
        WHERE json_type(r, '$.cpu_info."' || k || '"') = 'ARRAY'), MAP {}) AS numa,
    coalesce((SELECT map_from_entries(list({'k': regexp_replace(n, ':$', ''),
            'v': from_json(json_extract(r, '$.interfaces."' || n || '"'), '["VARCHAR"]')}))
        FROM unnest(names) AS u(n)), MAP {}) AS interfaces
FROM ifaces
