-- uses: quality_flag_cells
SELECT valuation_id, sub_vertical, ev_bracket, metric_type, p25, median_multiple, p75, deal_count,
       source_year, source_file, ingestion_date
FROM quality_flag_cells
WHERE is_valid
