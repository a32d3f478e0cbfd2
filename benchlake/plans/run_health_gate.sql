-- Per run: whether every saved cluster status passed, and when the first one failed.
WITH parsed AS (
    SELECT test_id, ts, CASE WHEN json_valid(status_json) THEN status_json::JSON END AS j FROM health_snapshots
), typed AS (
    SELECT test_id, ts, json_extract_string(j, '$.health.status') AS status,
        coalesce(list_filter(
            list_transform(list_sort(json_keys(j, '$.health.checks')),
                lambda k: json_extract_string(j, '$.health.checks."' || k || '".summary.message')),
            lambda m: m IS NOT NULL), []) AS messages
    FROM parsed
), verdicts AS (
    SELECT test_id, ts, coalesce(CASE
        WHEN status = 'HEALTH_OK' THEN true
        WHEN status = 'HEALTH_WARN' THEN len(messages) > 0 AND list_bool_and(list_transform(messages, lambda m: contains(m, 'too few PGs per OSD')))
        ELSE false
    END, false) AS passed
    FROM typed
)
SELECT test_id, count(*) AS snapshots, count(*) FILTER (WHERE NOT passed) AS failed,
    count(*) FILTER (WHERE NOT passed) = 0 AS passed, min(ts) FILTER (WHERE NOT passed) AS first_failure
FROM verdicts GROUP BY test_id
