-- fio logs whose paired report is missing or unusable, with their distinct line counts.
WITH reports AS (
    SELECT path, bool_or(trim(content, E' \t\n\r') <> ''
        AND NOT contains(content, 'Cannot send after transport endpoint shutdown')
        AND json_valid(content)) AS usable
    FROM archive_docs GROUP BY path
), logs AS (
    SELECT test_id, path,
        regexp_extract(path, '^(.*)/[^/]*$', 1) || '/json_output.'
            || regexp_extract(regexp_extract(path, '[^/]*$'), '^output\.([0-9]+)\.([^_]+)_', 1) || '.'
            || regexp_extract(regexp_extract(path, '[^/]*$'), '^output\.([0-9]+)\.([^_]+)_', 2) AS report,
        count(DISTINCT line) AS lines
    FROM fio_log_lines
    WHERE regexp_matches(regexp_extract(path, '[^/]*$'), '^output\.[0-9]+\.[^_]+_[^.]+\.[0-9]+\.log$')
    GROUP BY test_id, path
)
SELECT l.test_id, l.path, CASE WHEN r.path IS NULL THEN 'missing' ELSE 'invalid' END AS reason, l.lines
FROM logs l LEFT JOIN reports r ON r.path = l.report
WHERE r.usable IS NOT TRUE
