-- uses: quality_flag_cells
WITH listed AS (
    SELECT ingestion_date, source_file,
           [is_null_valid, is_positive_valid, is_percentile_valid, is_deal_count_valid,
            is_unique_valid, is_range_valid] AS flags
    FROM quality_flag_cells
), verdicts AS (
    SELECT ingestion_date, source_file, unnest(flags) AS verdict,
           unnest(['required', 'positive', 'percentile', 'deal_count', 'unique', 'range'])
               AS rule_name,
           len([flag FOR flag IN flags IF flag]) AS rules_passed
    FROM listed
)
SELECT ingestion_date, source_file, rule_name,
       count(*) FILTER (verdict) AS passed,
       count(*) FILTER (NOT verdict) AS failed,
       count(*) FILTER (verdict IS NULL) AS undecided,
       count(*) FILTER (verdict IS NOT TRUE AND rules_passed = 5) AS sole_cause
FROM verdicts
GROUP BY ALL
