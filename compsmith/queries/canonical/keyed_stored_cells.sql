-- The canonical cells, with the business key as one value in which nulls compare equal.
SELECT *, json_array(sub_vertical, ev_bracket, metric_type, source_year)::VARCHAR AS cell
FROM valuation_cells
