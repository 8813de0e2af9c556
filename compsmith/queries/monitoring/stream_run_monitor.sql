SELECT to_timestamp(epoch_us(event_time) // 3600000000 * 3600) AS hour_start,
       count(*) FILTER (run_status = 'RUNNING') AS started,
       count(*) FILTER (run_status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (run_status = 'FAILED') AS failed,
       count(*) - started - succeeded - failed AS other_events,
       coalesce(sum(records_read) FILTER (run_status IN ('SUCCEEDED', 'FAILED')), 0)::BIGINT
           AS records_read,
       coalesce(sum(records_rejected) FILTER (run_status IN ('SUCCEEDED', 'FAILED')), 0)::BIGINT
           AS records_rejected,
       failed / nullif(succeeded + failed, 0) AS failure_rate
FROM (SELECT DISTINCT * FROM run_events)
GROUP BY hour_start
