-- One row per readable copy and key under its data.
-- uses: parsed_copies
SELECT file_id, source_name, source_file, ingestion_date, is_last,
       name.key AS sub_vertical, name.value AS segments
FROM (SELECT * FROM parsed_copies WHERE readable), json_each(document, '$.data') AS name
