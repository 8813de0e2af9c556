-- uses: merge_steps
WITH steps AS (
    SELECT step, [p25, median_multiple, p75, deal_count] AS measures,
           lag([p25, median_multiple, p75, deal_count]) OVER (PARTITION BY cell ORDER BY step)
               AS previous
    FROM merge_steps
), days AS (
    SELECT ingestion_date,
           count(step) FILTER (previous IS NULL) AS rows_inserted,
           count(previous) AS rows_updated,
           count(step) FILTER (previous <> measures) AS rows_changed,
           (SELECT count(DISTINCT cell) FROM merge_steps AS met WHERE met.step < day.ingestion_date)
               AS size_before
    FROM (SELECT DISTINCT ingestion_date FROM staged_cells) AS day
    LEFT JOIN steps ON step = ingestion_date
    GROUP BY day.ingestion_date
)
SELECT ingestion_date, (row_number() OVER (ORDER BY ingestion_date))::INTEGER AS version,
       rows_inserted, rows_updated, rows_changed, size_before - rows_updated AS rows_copied,
       size_before + rows_inserted AS rows_output
FROM days
