-- uses: merge_steps
SELECT * EXCLUDE (cell, step, is_staged) REPLACE (
    arg_min(valuation_id, step) OVER (PARTITION BY cell) AS valuation_id,
    arg_min(source_file, step) OVER (PARTITION BY cell) AS source_file
)
FROM merge_steps
QUALIFY step = max(step) OVER (PARTITION BY cell)
