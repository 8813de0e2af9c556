-- uses: merge_steps
SELECT sub_vertical, ev_bracket, metric_type, source_year, p25, median_multiple, p75, deal_count,
       ingestion_date,
       CASE WHEN bool_and(is_staged) OVER (PARTITION BY cell) THEN 'inserted'
            WHEN is_staged THEN 'updated'
            WHEN count(*) OVER (PARTITION BY cell) > 1 THEN 'protected'
            ELSE 'untouched' END AS outcome
FROM merge_steps
QUALIFY row_number() OVER (PARTITION BY cell ORDER BY ingestion_date DESC, is_staged DESC) = 1
