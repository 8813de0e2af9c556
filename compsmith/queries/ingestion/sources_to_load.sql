-- uses: active_sources
SELECT *,
       source_name IN (
           SELECT source_name FROM bronze_files
           WHERE ingestion_date = (SELECT max(ingestion_date) FROM bronze_files)
       ) AS already_landed,
       load_type = 'FULL' OR source_name NOT IN (
           SELECT source_name FROM bronze_files
           WHERE ingestion_date = (SELECT max(ingestion_date) FROM bronze_files)
       ) AS should_copy
FROM active_sources
