-- uses: active_sources, expected_slots, parsed_copies
WITH slots AS (
    SELECT source_name, ingestion_date, file_id IS NOT NULL AS good,
           place - max(if(file_id IS NOT NULL, place, 0))
               OVER (PARTITION BY source_name ORDER BY place) AS gap_so_far
    FROM expected_slots
    LEFT JOIN (SELECT * FROM parsed_copies WHERE is_last AND readable)
        USING (source_name, ingestion_date)
)
SELECT source_name,
       (count(*) FILTER (good))::INTEGER AS good_dates,
       max(ingestion_date) FILTER (good) AS latest_good_date,
       (max(ingestion_date) - max(ingestion_date) FILTER (good))::INTEGER AS days_behind,
       coalesce(max(gap_so_far), 0)::INTEGER AS longest_gap,
       (
           SELECT count(*) FROM bronze_files AS copy
           WHERE copy.source_name = source.source_name
             AND make_timestamp(epoch_us(copy.landed_at))::DATE > copy.ingestion_date
       ) AS late_copies
FROM active_sources AS source LEFT JOIN slots USING (source_name)
GROUP BY source.source_name
