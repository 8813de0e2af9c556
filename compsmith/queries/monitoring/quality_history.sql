SELECT dataset_name, run_id, execution_timestamp, total_records, valid_records, quality_score,
       quality_status,
       rank() OVER (PARTITION BY dataset_name ORDER BY execution_timestamp DESC) AS recency,
       100 * sum(valid_records) OVER last_week / nullif(sum(total_records) OVER last_week, 0)
           AS trailing_score
FROM (SELECT DISTINCT * FROM quality_reports)
WINDOW last_week AS (
    PARTITION BY dataset_name ORDER BY make_timestamp(epoch_us(execution_timestamp))
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND CURRENT ROW
)
