-- uses: document_names
SELECT ingestion_date, source_file, sub_vertical, count(*) AS documents,
       coalesce(sum(len(json_keys(segments))), 0)::BIGINT AS entries,
       sub_vertical = 'other' OR sub_vertical LIKE 'other-%' AS is_catch_all
FROM document_names
WHERE is_last
GROUP BY ingestion_date, source_file, sub_vertical
