WITH centred AS (
    SELECT *, ln(median_multiple) AS y,
           sum(deal_count * source_year::DOUBLE) OVER series / sum(deal_count) OVER series
               AS mean_year,
           sum(deal_count * ln(median_multiple)) OVER series / sum(deal_count) OVER series AS mean_y
    FROM valuation_cells
    WHERE source_year IS NOT NULL
    WINDOW series AS (PARTITION BY sub_vertical, metric_type)
), fitted AS (
    SELECT sub_vertical, metric_type, mean_year, mean_y, count(*)::INTEGER AS years,
           max(source_year) + 1 AS forecast_year,
           sum(deal_count * (source_year - mean_year) * (y - mean_y))
               / sum(deal_count * (source_year - mean_year) ^ 2) AS slope
    FROM centred
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT sub_vertical, metric_type, years, exp(slope) AS growth_factor, forecast_year,
       exp(mean_y + slope * (forecast_year - mean_year)) AS forecast_multiple
FROM fitted
