-- uses: merge_steps, data_quality_run
SELECT * EXCLUDE (cell, step, is_staged) REPLACE (
    arg_min(valuation_id, step) OVER (PARTITION BY cell) AS valuation_id,
    arg_min(source_file, step) OVER (PARTITION BY cell) AS source_file
)
FROM merge_steps
WHERE step NOT IN (SELECT ingestion_date FROM data_quality_run WHERE quality_status = 'FAILED')
QUALIFY step = max(step) OVER (PARTITION BY cell)
