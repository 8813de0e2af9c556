-- uses: quality_flag_cells
SELECT valuation_id, sub_vertical, ev_bracket, metric_type, p25, median_multiple, p75, deal_count,
       source_year, source_file, ingestion_date,
       concat_ws(
           ',',
           if(is_null_valid, NULL, 'required'),
           if(is_positive_valid, NULL, 'positive'),
           if(is_percentile_valid, NULL, 'percentile'),
           if(is_deal_count_valid, NULL, 'deal_count'),
           if(is_unique_valid, NULL, 'unique'),
           if(is_range_valid, NULL, 'range')
       ) AS failed_rules
FROM quality_flag_cells
WHERE is_valid IS NOT TRUE
