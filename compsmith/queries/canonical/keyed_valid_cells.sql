-- The valid staged cells, with the business key as one value in which nulls compare equal.
-- uses: valid_staged_cells
SELECT *, json_array(sub_vertical, ev_bracket, metric_type, source_year)::VARCHAR AS cell
FROM valid_staged_cells
