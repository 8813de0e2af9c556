-- uses: grouped_cells
SELECT metric_type, grain,
       ['group_segment', 'group', 'segment', 'total'][1 + grouping(industry_group, segment)]
           AS detail,
       industry_group, segment, count(DISTINCT sub_vertical) AS industries, count(*) AS cells,
       sum(deal_count)::BIGINT AS total_deals,
       sum(median_multiple * deal_count) / sum(deal_count) AS weighted_multiple,
       median(median_multiple) AS median_of_medians
FROM (
    SELECT *, if(ev_bracket IS NULL, 'year', 'bracket') AS grain,
           coalesce(ev_bracket, source_year::VARCHAR) AS segment
    FROM grouped_cells
)
GROUP BY metric_type, grain, CUBE (industry_group, segment)
