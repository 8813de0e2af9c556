-- Doubles are rounded by way of their decimal text, as Spark rounds them.
-- uses: unpivoted_cells
SELECT * EXCLUDE (reject_reason) REPLACE (
    p25::VARCHAR::DECIMAL(10, 4) AS p25,
    median_value::VARCHAR::DECIMAL(10, 4) AS median_value,
    p75::VARCHAR::DECIMAL(10, 4) AS p75
)
FROM unpivoted_cells
WHERE reject_reason = ''
