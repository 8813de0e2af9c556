WITH dated AS (
    SELECT *, unnest(['2025-06-30', '2025-09-30', '2025-12-31', '2026-03-31']::DATE[]) AS as_of_date
    FROM valuation_cells
    WHERE metric_type = 'ev_ebitda'
), grouped AS (
    SELECT *, (
        SELECT arg_max(industry_group, industry_key) FROM dim_industry AS version
        WHERE version.sub_vertical = dated.sub_vertical AND effective_from <= as_of_date
          AND (effective_to IS NULL OR effective_to > as_of_date)
    ) AS industry_group
    FROM dated
)
SELECT as_of_date, industry_group, count(DISTINCT sub_vertical) AS industries, count(*) AS cells,
       avg(median_multiple) AS avg_median_ev_ebitda
FROM grouped
GROUP BY ALL
