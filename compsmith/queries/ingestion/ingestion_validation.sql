-- uses: active_sources, parsed_copies, document_names
WITH days AS (
    SELECT ingestion_date,
           (SELECT count(*) FROM active_sources) AS expected_sources,
           count(*) FILTER (counts AND payload <> '') AS files_present,
           count(*) FILTER (counts AND readable) AS readable_files,
           count(*) FILTER (counts AND readable AND source_file = 'ma_multiples')
               AS bracket_documents,
           count(*) FILTER (counts AND readable AND source_file = 'ma_multiples_by_year')
               AS yearly_documents
    FROM (
        SELECT *, is_last AND source_name IN (SELECT source_name FROM active_sources) AS counts
        FROM parsed_copies
    )
    GROUP BY ingestion_date
), names AS (
    SELECT ingestion_date, count(DISTINCT sub_vertical) AS industries
    FROM document_names JOIN active_sources USING (source_name)
    WHERE is_last AND source_file = 'ma_multiples'
    GROUP BY ingestion_date
)
SELECT ingestion_date, expected_sources, files_present, bracket_documents, yearly_documents,
       coalesce(industries, 0) AS sub_verticals_count,
       files_present = expected_sources AS all_files_present,
       if(readable_files = expected_sources, 'PASSED', 'FAILED') AS status
FROM days LEFT JOIN names USING (ingestion_date)
