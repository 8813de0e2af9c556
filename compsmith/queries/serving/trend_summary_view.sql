-- uses: ebitda_facts
SELECT sub_vertical, industry_group, year, median_value AS median_ev_ebitda,
       previous.median AS prior_year_median,
       if(
           previous.year = year - 1,
           (median_value::DOUBLE - previous.median) / nullif(previous.median, 0) * 100,
           NULL
       ) AS yoy_change_pct
FROM (
    SELECT *,
           lag({year: year, median: median_value})
               OVER (PARTITION BY sub_vertical ORDER BY year, median_value) AS previous
    FROM ebitda_facts
    WHERE year IS NOT NULL
)
