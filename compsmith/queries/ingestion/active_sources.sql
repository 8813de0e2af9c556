-- The sources to ingest, with the registry's defaults and conflicts resolved.
SELECT source_name,
       arg_max(source_url, metadata_id) AS source_url,
       arg_max(target_path, metadata_id) AS target_path,
       if(bool_and(coalesce(load_type, 'FULL') = 'INCREMENTAL'), 'INCREMENTAL', 'FULL') AS load_type
FROM source_registry
WHERE coalesce(is_active, true)
GROUP BY source_name
