-- uses: keyword_matches
SELECT industry_key, sub_vertical, industry_group AS stored_group,
       coalesce(matches[1], 'Other') AS keyword_group,
       coalesce(array_to_string(matches, ','), '') AS matching_groups,
       len(matches) > 1 AS is_ambiguous, keyword_group <> industry_group AS disagrees
FROM dim_industry JOIN keyword_matches USING (sub_vertical)
WHERE is_current AND (is_ambiguous OR disagrees)
