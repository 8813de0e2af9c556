-- uses: data_quality_run
SELECT ingestion_date, total_records, valid_records, duplicate_records, late_records,
       quality_score, quality_status
FROM data_quality_run
JOIN (
    SELECT ingestion_date,
           count(*) FILTER (make_timestamp(epoch_us(staged_at))::DATE > ingestion_date)
               AS late_records
    FROM staged_cells
    GROUP BY ingestion_date
) USING (ingestion_date)
