-- The dimension without its keys.
WITH loads AS (
    SELECT sub_vertical, load_date, any_value(industry_group) AS industry_group
    FROM staged_industries
    GROUP BY sub_vertical, load_date
    HAVING count(DISTINCT staged_industries.industry_group) = 1
), opened AS (
    SELECT loads.*
    FROM loads LEFT JOIN (SELECT * FROM dim_industry WHERE is_current) AS held USING (sub_vertical)
    QUALIFY loads.industry_group IS DISTINCT FROM coalesce(
        lag(loads.industry_group) OVER (PARTITION BY sub_vertical ORDER BY loads.load_date),
        held.industry_group
    )
)
SELECT sub_vertical, industry_group, effective_from,
       if(is_current, closed_on, effective_to) AS effective_to,
       is_current AND closed_on IS NULL AS is_current
FROM dim_industry
LEFT JOIN (SELECT sub_vertical, min(load_date) AS closed_on FROM opened GROUP BY ALL)
    USING (sub_vertical)
UNION ALL
SELECT sub_vertical, industry_group, load_date, lead(load_date) OVER by_load,
       lead(load_date) OVER by_load IS NULL
FROM opened
WINDOW by_load AS (PARTITION BY sub_vertical ORDER BY load_date)
