-- uses: parsed_copies, document_entries
WITH fields AS (
    SELECT file_id, 'top' AS field_level, unnest(json_keys(document)) AS field_name
    FROM parsed_copies WHERE readable
    UNION ALL
    SELECT file_id, 'entry', unnest(json_keys(entry)) FROM document_entries
    UNION ALL
    SELECT file_id, 'cell', unnest(json_keys(cell.value))
    FROM document_entries, json_each(entry) AS cell
)
SELECT source_file, field_level, field_name, count(*) AS occurrences,
       count(DISTINCT file_id) AS documents, count(DISTINCT source_name) AS sources,
       min(ingestion_date) AS first_seen, max(ingestion_date) AS last_seen
FROM fields JOIN parsed_copies USING (file_id)
WHERE is_last
GROUP BY ALL
