-- Stored cells and valid staged cells; step is the order in which a merge meets them.
-- uses: keyed_stored_cells, keyed_valid_cells
SELECT *, '-infinity'::DATE AS step, false AS is_staged FROM keyed_stored_cells
UNION ALL BY NAME
SELECT *, ingestion_date AS step, true AS is_staged FROM keyed_valid_cells
