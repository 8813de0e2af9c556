-- uses: keyed_valid_cells
SELECT sub_vertical, ev_bracket, metric_type, source_year, p25, median_multiple, p75, deal_count,
       source_file, ingestion_date
FROM keyed_valid_cells
WHERE ingestion_date <= DATE '2026-03-05'
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY cell)
