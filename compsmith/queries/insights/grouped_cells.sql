-- The canonical cells of current industries, with their group.
SELECT valuation_cells.*, industry_group
FROM valuation_cells JOIN dim_industry USING (sub_vertical)
WHERE is_current
