-- The current EV/EBITDA facts that have a median.
-- uses: current_facts
SELECT * FROM current_facts WHERE metric_code = 'ev_ebitda' AND median_value IS NOT NULL
