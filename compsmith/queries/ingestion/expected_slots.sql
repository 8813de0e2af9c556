-- Every active source on every date with a delivery; place numbers the dates from 1.
-- uses: active_sources
SELECT source_name, unnest(days) AS ingestion_date, generate_subscripts(days, 1) AS place
FROM (
    SELECT source_name, (SELECT list_sort(list(DISTINCT ingestion_date)) FROM bronze_files) AS days
    FROM active_sources
)
