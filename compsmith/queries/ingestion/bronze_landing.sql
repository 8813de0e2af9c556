-- uses: active_sources
SELECT ingestion_date, source_name, load_type, file_id,
       strlen(coalesce(payload, '')) AS size_bytes,
       sha256(coalesce(payload, '')) AS payload_sha256,
       if(load_type = 'INCREMENTAL', count(*) OVER slot - 1, 0) AS deliveries_skipped
FROM bronze_files JOIN active_sources USING (source_name)
WINDOW slot AS (PARTITION BY ingestion_date, source_name)
QUALIFY row_number() OVER (slot ORDER BY landed_at, file_id)
        = if(load_type = 'INCREMENTAL', 1, count(*) OVER slot)
