-- uses: expected_brackets
WITH expected AS (
    SELECT ingestion_date, unnest((SELECT list(ev_bracket) FROM expected_brackets)) AS ev_bracket
    FROM (SELECT DISTINCT ingestion_date FROM staged_cells)
), seen AS (
    SELECT ingestion_date, ev_bracket, count(*) AS found
    FROM staged_cells WHERE ev_bracket IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT ingestion_date, ev_bracket, ev_bracket_label, bracket_order, coalesce(found, 0) AS cells,
           CASE WHEN found IS NULL THEN 'missing'
                WHEN bracket_order IS NULL THEN 'unexpected'
                ELSE 'matched' END AS drift
    FROM (SELECT * FROM expected FULL JOIN seen USING (ingestion_date, ev_bracket))
    LEFT JOIN expected_brackets USING (ev_bracket)
)
SELECT *, bool_and(drift = 'matched') OVER (PARTITION BY ingestion_date) AS batch_matches
FROM compared
