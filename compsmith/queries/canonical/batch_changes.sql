-- uses: keyed_valid_cells
WITH days AS (
    SELECT ingestion_date AS today, lag(ingestion_date) OVER (ORDER BY ingestion_date) AS yesterday
    FROM (SELECT DISTINCT ingestion_date FROM staged_cells)
    QUALIFY yesterday IS NOT NULL
)
SELECT today AS ingestion_date,
       coalesce(later.sub_vertical, earlier.sub_vertical) AS sub_vertical,
       coalesce(later.ev_bracket, earlier.ev_bracket) AS ev_bracket,
       coalesce(later.metric_type, earlier.metric_type) AS metric_type,
       coalesce(later.source_year, earlier.source_year) AS source_year,
       CASE WHEN earlier.p25 IS NULL THEN 'added'
            WHEN later.p25 IS NULL THEN 'removed'
            ELSE 'revised' END AS change_type,
       earlier.median_multiple AS old_median, later.median_multiple AS new_median,
       earlier.deal_count AS old_deal_count, later.deal_count AS new_deal_count
FROM (SELECT * FROM days JOIN keyed_valid_cells ON ingestion_date = yesterday) AS earlier
FULL JOIN (SELECT * FROM days JOIN keyed_valid_cells ON ingestion_date = today) AS later
    USING (today, cell)
WHERE [earlier.p25, earlier.median_multiple, earlier.p75, earlier.deal_count]
      IS DISTINCT FROM [later.p25, later.median_multiple, later.p75, later.deal_count]
