-- Per COSBench workload stage and operation: samples, time span, total operations and mean success ratio.
WITH report_lines AS (
    SELECT DISTINCT test_id, path, line_no, line FROM cos_lines
    WHERE regexp_matches(regexp_extract(path, '([^/]*)/[^/]*$', 1), '^w[0-9]+-')
      AND regexp_extract(path, '[^/]*$') = regexp_extract(path, '([^/]*)/[^/]*$', 1) || '.csv'
), report_head AS (
    SELECT path, string_split(line, ',') AS h FROM report_lines WHERE line_no = 0
), stage_rows AS (
    SELECT r.test_id, regexp_extract(r.path, '([^/]*)/[^/]*$', 1) AS workload, r.line_no,
        string_split(r.line, ',') AS c, rh.h
    FROM report_lines r JOIN report_head rh ON r.path = rh.path WHERE r.line_no > 0
), stages AS (
    SELECT test_id, workload, line_no, c[list_position(h, 'Stage')] AS stage,
        list_transform(c[list_position(h, 'Detailed Status'):], lambda e: {
            'status': trim(split_part(e, ' @ ', 1)),
            'at': try_strptime(trim(split_part(e, ' @ ', 2)), '%Y-%m-%d %H:%M:%S')}) AS entries
    FROM stage_rows
), stage_times AS (
    SELECT *,
        list_last(list_filter(entries, lambda e: e.status = 'launching')).at AS launched,
        list_last(list_filter(entries, lambda e: contains(e.status, 'launching') OR contains(e.status, 'aborted')
                                            OR contains(e.status, 'failed') OR contains(e.status, 'terminated'))).at AS ts
    FROM stages
), firsts AS (
    SELECT test_id, workload, stage, arg_min(coalesce(launched, ts), line_no) AS start FROM stage_times
    GROUP BY test_id, workload, stage
), sample_lines AS (
    SELECT DISTINCT s.test_id, s.path, s.line_no, s.line, f.workload, f.stage, f.start FROM cos_lines s
    JOIN firsts f ON s.path = f.test_id || '/' || f.workload || '/' || f.stage || '.csv'
), heads AS (
    SELECT path,
        max(CASE WHEN line_no = 0 THEN string_split(line, ',') END) AS h0,
        max(CASE WHEN line_no = 1 THEN string_split(line, ',') END) AS h1
    FROM sample_lines GROUP BY path
), data AS (
    SELECT s.*, string_split(s.line, ',') AS c, hd.h0, hd.h1 FROM sample_lines s JOIN heads hd ON s.path = hd.path
    WHERE s.line_no >= 2 AND len(string_split(s.line, ',')) = len(hd.h0)
), timed AS (
    SELECT *, (split_part(c[1], ':', 1)::INTEGER * 3600 + split_part(c[1], ':', 2)::INTEGER * 60
               + split_part(c[1], ':', 3)::INTEGER) AS secs
    FROM data
), rolled AS (
    SELECT *, coalesce(lag(secs) OVER (PARTITION BY path ORDER BY line_no),
                       extract('epoch' FROM start::TIME)::INTEGER) AS prev_secs
    FROM timed
), dated AS (
    SELECT *, sum(CASE WHEN secs < prev_secs THEN 1 ELSE 0 END) OVER (PARTITION BY path ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS days
    FROM rolled
), cells AS (
    SELECT test_id, workload, stage, line_no,
        (start::DATE + to_days(days::INTEGER))::TIMESTAMP + to_seconds(secs) AS ts,
        h0, h1, unnest(range(2, len(c) + 1)) AS j, c
    FROM dated
), typed AS (
    SELECT test_id, workload, stage, line_no, ts,
        list_last(list_filter(h0[1:j], lambda x: trim(x) <> '')) AS metric_type,
        h1[j] AS op_type,
        trim(replace(c[j], '%', '')) AS raw
    FROM cells
), metrics AS (
    SELECT test_id, workload, stage, line_no, ts, metric_type, op_type,
        CASE WHEN raw IN ('N/A', '-') THEN 0.0 ELSE raw::DOUBLE END AS value
    FROM typed
    WHERE raw IN ('N/A', '-') OR regexp_matches(raw, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
)
SELECT test_id, workload, stage, op_type, count(DISTINCT line_no) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
    sum(value) FILTER (WHERE metric_type = 'Op-Count') AS ops,
    avg(value) FILTER (WHERE metric_type = 'Succ-Ratio') AS avg_succ_ratio
FROM metrics GROUP BY test_id, workload, stage, op_type
