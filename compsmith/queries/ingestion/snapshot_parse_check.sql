-- uses: parsed_copies
SELECT file_id, source_name, ingestion_date,
       CASE WHEN coalesce(payload, '') = '' THEN 'empty'
            WHEN document IS NULL THEN 'malformed'
            WHEN readable THEN 'ok'
            ELSE 'no_data' END AS parse_status,
       len(json_keys(document))::INTEGER AS top_level_fields,
       if(readable, len(json_keys(document, '$.data')), NULL)::INTEGER AS sub_verticals
FROM parsed_copies
