-- One row per readable copy, industry and bracket or year.
-- uses: document_names
SELECT file_id, source_name, source_file, ingestion_date, is_last, sub_vertical,
       member.key AS segment, member.value AS entry,
       if(regexp_full_match(member.key, '[+-]?\d+'), try_cast(member.key AS INTEGER), NULL) AS year
FROM (SELECT * FROM document_names WHERE json_type(segments) = 'OBJECT'),
     json_each(segments) AS member
WHERE member.type = 'OBJECT'
