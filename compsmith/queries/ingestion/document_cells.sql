-- The typed cells of every readable copy.
-- uses: document_entries
SELECT file_id, source_name, is_last, sub_vertical,
       if(source_file = 'ma_multiples', segment, NULL) AS ev_bracket,
       metric_type,
       if(source_file = 'ma_multiples_by_year', year, NULL) AS source_year,
       if(isfinite(p25), p25, NULL) AS p25,
       if(isfinite(p50), p50, NULL) AS median_multiple,
       if(isfinite(p75), p75, NULL) AS p75,
       if(n = floor(n), try_cast(n AS INTEGER), NULL) AS deal_count,
       source_file, ingestion_date
FROM (
    SELECT entries.*, cell.key AS metric_type,
           try_cast(cell.value ->> 'n' AS DOUBLE) AS n,
           try_cast(cell.value ->> 'p25' AS DOUBLE) AS p25,
           try_cast(cell.value ->> 'p50' AS DOUBLE) AS p50,
           try_cast(cell.value ->> 'p75' AS DOUBLE) AS p75
    FROM document_entries AS entries, json_each(entry) AS cell
    WHERE cell.type = 'OBJECT'
)
WHERE sub_vertical <> 'other' AND sub_vertical NOT LIKE 'other-%'
  AND (source_file = 'ma_multiples'
       OR source_file = 'ma_multiples_by_year' AND metric_type IN ('ev_ebitda', 'ev_revenue'))
