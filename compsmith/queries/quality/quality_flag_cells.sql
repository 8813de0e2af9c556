SELECT *,
       is_null_valid AND is_positive_valid AND is_percentile_valid AND is_deal_count_valid
           AND is_unique_valid AND is_range_valid AS is_valid
FROM (
    SELECT * EXCLUDE (staged_at),
           count(*) OVER same_key AS key_count,
           sub_vertical IS NOT NULL AND CASE source_file
               WHEN 'ma_multiples' THEN ev_bracket IS NOT NULL
               WHEN 'ma_multiples_by_year' THEN source_year IS NOT NULL
               ELSE false END AS is_null_valid,
           p25 > 0 AND median_multiple > 0 AND p75 > 0 AS is_positive_valid,
           p25 <= median_multiple AND median_multiple <= p75 AS is_percentile_valid,
           deal_count >= 10 AS is_deal_count_valid,
           count(*) OVER same_key = 1 AS is_unique_valid,
           CASE metric_type
               WHEN 'ev_ebitda' THEN median_multiple BETWEEN 0.5 AND 60
               WHEN 'ev_revenue' THEN median_multiple BETWEEN 0.05 AND 25
               ELSE false END AS is_range_valid
    FROM staged_cells
    WINDOW same_key AS
        (PARTITION BY ingestion_date, sub_vertical, ev_bracket, metric_type, source_year)
)
