-- The reports without their run id and time. Integer arithmetic sends exact halves to even.
-- uses: quality_flag_cells
WITH counts AS (
    SELECT ingestion_date, 'silver_valuation_multiple_staging' AS dataset_name,
           count(*) AS total_records,
           count(*) FILTER (is_valid) AS valid_records,
           count(*) FILTER (is_valid IS NOT TRUE) AS invalid_records,
           count(*) FILTER (key_count > 1) AS duplicate_records,
           count(*) FILTER (NOT is_null_valid) AS null_records
    FROM quality_flag_cells
    GROUP BY ingestion_date
), divided AS (
    SELECT *, valid_records * 10000 // total_records AS whole,
           valid_records * 10000 % total_records AS rest
    FROM counts
)
SELECT * EXCLUDE (whole, rest),
       (whole + if(2 * rest + whole % 2 > total_records, 1, 0)) / 100 AS quality_score,
       if(quality_score >= 95, 'PASSED', 'FAILED') AS quality_status
FROM divided
