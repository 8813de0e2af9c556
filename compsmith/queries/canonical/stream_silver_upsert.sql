-- uses: merge_newer_only
SELECT * EXCLUDE (outcome) FROM merge_newer_only
