-- uses: both_metrics
SELECT * EXCLUDE (year) FROM both_metrics WHERE ev_bracket IS NOT NULL
