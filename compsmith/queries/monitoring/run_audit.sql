SELECT run_id, runs.job_name, start_time, event_time AS end_time,
       coalesce(run_status, 'RUNNING') AS run_status, records_read::INTEGER AS records_read,
       records_written::INTEGER AS records_written, records_rejected::INTEGER AS records_rejected,
       error_message,
       (epoch_us(event_time) - epoch_us(start_time)) / 1e6 AS duration_seconds
FROM (
    SELECT run_id, arg_min(job_name, event_id) AS job_name,
           min(event_time) FILTER (run_status = 'RUNNING') AS start_time
    FROM run_events
    WHERE run_status IN ('RUNNING', 'SUCCEEDED', 'FAILED')
    GROUP BY run_id
) AS runs
LEFT JOIN (
    SELECT * FROM run_events
    WHERE run_status IN ('SUCCEEDED', 'FAILED')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1
) USING (run_id)
