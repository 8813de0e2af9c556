-- uses: grouped_cells
SELECT *,
       CASE WHEN round(median_multiple, 9) < round(peer_q1 - 1.5 * (peer_q3 - peer_q1), 9)
           THEN 'low'
            WHEN round(median_multiple, 9) > round(peer_q3 + 1.5 * (peer_q3 - peer_q1), 9)
                THEN 'high'
       END AS side
FROM (
    SELECT sub_vertical, ev_bracket, metric_type, source_year, industry_group, median_multiple,
           count(*) OVER alike AS peers,
           quantile_cont(median_multiple, 0.25) OVER alike AS peer_q1,
           quantile_cont(median_multiple, 0.75) OVER alike AS peer_q3
    FROM grouped_cells
    WINDOW alike AS (PARTITION BY industry_group, metric_type, ev_bracket, source_year)
)
WHERE side IS NOT NULL
