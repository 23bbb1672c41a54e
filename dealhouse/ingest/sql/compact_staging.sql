-- Each date's rows with and without exact copies, and its row numbers that several different rows share.
WITH ids AS (
    SELECT ingestion_date, sum(copies) AS rows_before, count(*) AS rows_after
    FROM (SELECT *, count(*) AS copies FROM staging_deals GROUP BY ALL)
    GROUP BY ingestion_date, staging_raw_id
)
SELECT ingestion_date, sum(rows_before)::BIGINT AS rows_before, sum(rows_after)::BIGINT AS rows_after,
       count(*) FILTER (ids.rows_after > 1) AS conflicting_ids
FROM ids
GROUP BY ingestion_date
