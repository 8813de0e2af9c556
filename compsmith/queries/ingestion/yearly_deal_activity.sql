-- uses: document_entries
SELECT ingestion_date, year, count(*) AS entries,
       count(*) FILTER ((entry ->> 'ev_ebitda') IS NULL AND (entry ->> 'ev_revenue') IS NULL)
           AS entries_without_multiples,
       coalesce(sum(deals), 0)::BIGINT AS total_deals,
       sum(deals * size) FILTER (deals > 0) / sum(deals) FILTER (deals > 0 AND size IS NOT NULL)
           AS avg_deal_value_m
FROM (
    SELECT *, try_cast(entry ->> 'n_deals' AS DOUBLE) AS deals,
           try_cast(entry ->> 'median_deal_value_m' AS DOUBLE) AS size
    FROM document_entries
)
WHERE is_last AND source_file = 'ma_multiples_by_year' AND year IS NOT NULL
  AND sub_vertical <> 'other' AND sub_vertical NOT LIKE 'other-%'
GROUP BY ingestion_date, year
