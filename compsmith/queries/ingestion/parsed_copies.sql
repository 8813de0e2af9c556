-- Every delivery with its JSON object, if it is one, and whether it is its slot's last copy.
SELECT *, coalesce(json_type(document, '$.data') = 'OBJECT', false) AS readable
FROM (
    SELECT *,
           CASE WHEN json_valid(payload) THEN
               CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END
           END AS document,
           row_number() OVER (
               PARTITION BY source_name, ingestion_date ORDER BY landed_at DESC, file_id DESC
           ) = 1 AS is_last
    FROM bronze_files
)
