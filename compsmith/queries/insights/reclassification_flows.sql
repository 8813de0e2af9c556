SELECT date_trunc('month', effective_from)::DATE AS change_month, from_group,
       industry_group AS to_group, count(*) AS moves, count(DISTINCT sub_vertical) AS industries,
       avg(days) AS avg_days_before
FROM (
    SELECT *, lag(industry_group) OVER history AS from_group,
           effective_from - lag(effective_from) OVER history AS days
    FROM dim_industry
    WINDOW history AS (PARTITION BY sub_vertical ORDER BY effective_from, industry_key)
)
WHERE from_group <> industry_group
GROUP BY ALL
