WITH checks AS (
    SELECT 'staged_cells' AS table_name, count(*) AS rows_checked, [
        ('sub_vertical', 'not_null', count(*) - count(sub_vertical)),
        ('metric_type', 'not_null', count(*) - count(metric_type)),
        ('sub_vertical', 'max_length', count(*) FILTER (length(sub_vertical) > 100)),
        ('ev_bracket', 'max_length', count(*) FILTER (length(ev_bracket) > 50)),
        ('metric_type', 'max_length', count(*) FILTER (length(metric_type) > 20))
    ] AS results
    FROM staged_cells
    UNION ALL
    SELECT 'source_registry', count(*), [
        ('load_type', 'not_null', count(*) - count(load_type)),
        ('is_active', 'not_null', count(*) - count(is_active)),
        ('source_name', 'max_length', count(*) FILTER (length(source_name) > 100)),
        ('source_url', 'max_length', count(*) FILTER (length(source_url) > 500)),
        ('target_path', 'max_length', count(*) FILTER (length(target_path) > 500)),
        ('load_type', 'allowed_values', count(*) FILTER (load_type NOT IN ('FULL', 'INCREMENTAL')))
    ]
    FROM source_registry
    UNION ALL
    SELECT 'run_events', count(*), [
        ('run_id', 'max_length', count(*) FILTER (length(run_id) > 50)),
        ('job_name', 'max_length', count(*) FILTER (length(job_name) > 100)),
        ('run_status', 'allowed_values',
         count(*) FILTER (run_status NOT IN ('RUNNING', 'SUCCEEDED', 'FAILED')))
    ]
    FROM run_events
)
SELECT table_name, result[1] AS column_name, result[2] AS check_type, rows_checked,
       result[3] AS violations
FROM (SELECT table_name, rows_checked, unnest(results) AS result FROM checks)
