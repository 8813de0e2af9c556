-- uses: merge_steps
WITH newest AS (
    SELECT ingestion_date,
           json_array(sub_vertical, ev_bracket, metric_type, source_year)::VARCHAR AS cell
    FROM staged_cells
    WHERE ingestion_date = (SELECT max(ingestion_date) FROM staged_cells)
)
SELECT sub_vertical, ev_bracket, metric_type, source_year, median_multiple,
       ingestion_date AS last_confirmed,
       greatest((SELECT max(ingestion_date) FROM newest) - ingestion_date, 0)::INTEGER
           AS days_stale,
       if(cell IN (SELECT cell FROM newest), 'invalid', 'absent') AS reason
FROM (SELECT * FROM merge_steps QUALIFY step = max(step) OVER (PARTITION BY cell))
WHERE step NOT IN (SELECT ingestion_date FROM newest)
