-- uses: run_audit
SELECT job_name, count(*) AS runs,
       count(*) FILTER (run_status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (run_status = 'FAILED') AS failed,
       succeeded / nullif(succeeded + failed, 0) AS success_rate,
       coalesce(sum(records_read), 0)::BIGINT AS records_read,
       coalesce(sum(records_rejected), 0)::BIGINT AS records_rejected,
       avg(duration_seconds) AS avg_duration_seconds,
       max(end_time) FILTER (run_status = 'SUCCEEDED') AS latest_success,
       avg(quality_score) AS avg_quality_score
FROM run_audit
LEFT JOIN (
    SELECT run_id, quality_score FROM quality_reports
    WHERE quality_score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id ORDER BY execution_timestamp DESC, quality_score DESC
    ) = 1
) USING (run_id)
GROUP BY job_name
