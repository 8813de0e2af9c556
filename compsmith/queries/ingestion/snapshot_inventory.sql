-- uses: expected_slots, parsed_copies
SELECT ingestion_date, source_name, place IS NOT NULL AS expected, coalesce(copies, 0) AS copies,
       coalesce(last_size, 0) > 0 AS file_exists, coalesce(last_size, 0) AS size_bytes
FROM expected_slots
FULL JOIN (
    SELECT ingestion_date, source_name, count(*) AS copies,
           max(strlen(payload)) FILTER (is_last) AS last_size
    FROM parsed_copies
    GROUP BY ALL
) USING (ingestion_date, source_name)
