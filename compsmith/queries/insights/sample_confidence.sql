SELECT metric_type,
       CASE WHEN deal_count <= 19 THEN 'under_20'
            WHEN deal_count <= 49 THEN '20_49'
            WHEN deal_count <= 99 THEN '50_99'
            ELSE '100_plus' END AS deal_band,
       count(*) AS cells, avg(deal_count) AS avg_deal_count,
       median((p75 - p25) / median_multiple) AS median_relative_spread,
       median(1.57 * ((p75 - p25) / median_multiple) / sqrt(deal_count)) AS median_relative_margin
FROM valuation_cells
GROUP BY ALL
