-- The staged cells, without their generated ids.
-- uses: document_cells
SELECT sub_vertical, ev_bracket, metric_type, p25, median_multiple, p75, deal_count, source_year,
       source_file, ingestion_date
FROM document_cells
WHERE is_last
