-- What becomes of each date's rows in the fact load, and the date's audit line.
WITH marked AS (
    SELECT ingestion_date, deal_id,
           ingestion_date = min(ingestion_date) OVER (PARTITION BY deal_id)
               AND NOT EXISTS (SELECT * FROM fact_deals WHERE deal_id_nk = deal_id) AS is_new
    FROM staging_deals
)
SELECT ingestion_date, count(*) AS staged_rows, count(*) - count(deal_id) AS no_id_rows,
       count(DISTINCT deal_id) FILTER (is_new) AS new_deals,
       count(DISTINCT deal_id) FILTER (NOT is_new) AS known_deals,
       count(deal_id) - count(DISTINCT deal_id) AS surplus_rows,
       printf('Update complete. Checked %d staging rows for ingestion_date %s.', count(*), ingestion_date::VARCHAR)
           AS log
FROM marked
GROUP BY ingestion_date
