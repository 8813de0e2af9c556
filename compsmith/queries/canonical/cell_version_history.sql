-- uses: keyed_valid_cells
WITH marked AS (
    SELECT *,
           [p25, median_multiple, p75, deal_count] IS DISTINCT FROM
               lag([p25, median_multiple, p75, deal_count])
               OVER (PARTITION BY cell ORDER BY ingestion_date) AS starts
    FROM keyed_valid_cells
), numbered AS (
    SELECT *,
           (sum(starts::INTEGER) OVER (PARTITION BY cell ORDER BY ingestion_date))::INTEGER
               AS version
    FROM marked
)
SELECT sub_vertical, ev_bracket, metric_type, source_year, version, p25, median_multiple, p75,
       deal_count, min(ingestion_date) AS valid_from,
       lead(min(ingestion_date)) OVER (PARTITION BY cell ORDER BY version) AS valid_to,
       count(*)::INTEGER AS sightings
FROM numbered
GROUP BY cell, sub_vertical, ev_bracket, metric_type, source_year, version, p25, median_multiple,
         p75, deal_count
