-- The industry table without its generated ids.
-- uses: keyword_matches
SELECT sub_vertical, coalesce(matches[1], 'Other') AS industry_group, 'Active' AS industry_status
FROM keyword_matches SEMI JOIN staged_cells USING (sub_vertical)
