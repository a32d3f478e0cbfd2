-- Distinct stages of each COSBench workload report, in report order, with their operation types.
WITH report_lines AS (
    SELECT DISTINCT test_id, path, line_no, line FROM cos_lines
    WHERE regexp_matches(regexp_extract(path, '([^/]*)/[^/]*$', 1), '^w[0-9]+-')
      AND regexp_extract(path, '[^/]*$') = regexp_extract(path, '([^/]*)/[^/]*$', 1) || '.csv'
), report_head AS (
    SELECT path, string_split(line, ',') AS h FROM report_lines WHERE line_no = 0
), stage_rows AS (
    SELECT r.test_id, regexp_extract(r.path, '([^/]*)/[^/]*$', 1) AS workload, r.line_no,
        string_split(r.line, ',')[list_position(rh.h, 'Stage')] AS stage,
        string_split(r.line, ',')[list_position(rh.h, 'Op-Type')] AS op_type
    FROM report_lines r JOIN report_head rh ON r.path = rh.path WHERE r.line_no > 0
), op_firsts AS (
    SELECT test_id, workload, stage, op_type, min(line_no) AS first FROM stage_rows
    WHERE op_type IS NOT NULL GROUP BY ALL
)
SELECT s.test_id, s.workload, s.stage, min(s.line_no)::INTEGER AS first_line_no,
    coalesce((SELECT list(o.op_type ORDER BY o.first, o.op_type) FROM op_firsts o
        WHERE o.test_id = s.test_id AND o.workload = s.workload AND o.stage IS NOT DISTINCT FROM s.stage), []::VARCHAR[]) AS op_types,
    count(*) AS rows
FROM stage_rows s GROUP BY s.test_id, s.workload, s.stage
