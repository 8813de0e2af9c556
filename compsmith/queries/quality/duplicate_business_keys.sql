SELECT ingestion_date, sub_vertical, ev_bracket, metric_type, source_year, count(*) AS key_count,
       count(DISTINCT [p25, median_multiple, p75, deal_count]) AS variants,
       min(median_multiple) AS min_median, max(median_multiple) AS max_median,
       min(staged_at) AS first_staged_at, max(staged_at) AS last_staged_at
FROM staged_cells
GROUP BY ALL
HAVING count(*) > 1
