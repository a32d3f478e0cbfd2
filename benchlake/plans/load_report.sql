-- Created, duplicate and failed records of a create-only load into an empty target, then of a repeat.
WITH counts AS (
    SELECT count(*) AS rows,
        count(*) FILTER (WHERE doc_id IS NULL OR dataset IS NULL) AS failed,
        count(DISTINCT doc_id) FILTER (WHERE doc_id IS NOT NULL AND dataset IS NOT NULL) AS ids
    FROM bulk_records
)
SELECT 1 AS pass_no, rows, ids AS created, rows - failed - ids AS duplicates, failed FROM counts
UNION ALL
SELECT 2 AS pass_no, rows, 0 AS created, rows - failed AS duplicates, failed FROM counts
