SELECT sub_vertical, load_date, min(industry_group) AS one_group, max(industry_group) AS other_group
FROM staged_industries
GROUP BY sub_vertical, load_date
HAVING count(DISTINCT industry_group) > 1
