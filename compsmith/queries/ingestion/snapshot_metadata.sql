-- uses: parsed_copies
SELECT ingestion_date, source_name, source_file,
       document ->> 'generated_at' AS generated_at,
       document ->> 'schema_version' AS schema_version,
       document ->> 'license' AS license,
       document ->> 'methodology' AS methodology,
       document ->> 'source_window' AS source_window,
       document ->> 'source' AS source,
       coalesce(integers[1], integers[2]) AS min_cell_n,
       integers[3] AS year_from,
       integers[4] AS year_to
FROM (
    SELECT *,
           [
               if(regexp_full_match(text, '[+-]?\d+'), try_cast(text AS INTEGER), NULL)
               FOR text IN json_extract_string(
                   document,
                   ['$.min_cell_n', '$.min_n_per_cell', '$.year_range[0]', '$.year_range[#-1]']
               )
           ] AS integers
    FROM parsed_copies
    WHERE is_last AND readable
)
