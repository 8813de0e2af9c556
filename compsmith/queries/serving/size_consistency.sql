-- uses: ebitda_facts
WITH ladders AS (
    SELECT sub_vertical, industry_group, list(mean ORDER BY bracket_order, ev_bracket_key) AS means
    FROM (
        SELECT sub_vertical, industry_group, bracket_order, ev_bracket_key,
               sum(median_value)::DOUBLE / count(*) AS mean
        FROM ebitda_facts WHERE ev_bracket IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
), climbed AS (
    SELECT *, [round(means[i + 1], 9) - round(means[i], 9) FOR i IN range(1, len(means))] AS steps
    FROM ladders
    WHERE len(means) >= 2
)
SELECT sub_vertical, industry_group, len(means)::INTEGER AS brackets,
       len([step FOR step IN steps IF step > 0])::INTEGER AS steps_up,
       len([step FOR step IN steps IF step < 0])::INTEGER AS steps_down,
       CASE WHEN list_min(steps) > 0 THEN 'rising'
            WHEN list_max(steps) < 0 THEN 'falling'
            ELSE 'mixed' END AS pattern,
       means[-1] / nullif(means[1], 0) AS top_to_bottom_ratio
FROM climbed
