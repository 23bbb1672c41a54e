-- Each deal's first reported win, by ingestion date and by how late the report came.
WITH wins AS (
    SELECT ingestion_date, deal_value, won_time::DATE AS won_on, ingestion_date - won_time::DATE AS delay
    FROM staging_deals
    WHERE deal_id IS NOT NULL AND won_time IS NOT NULL AND deal_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY deal_id ORDER BY ingestion_date, staging_raw_id DESC, deal_value DESC, won_time DESC) = 1
)
SELECT ingestion_date,
       CASE WHEN delay < 0 THEN 'early' WHEN delay = 0 THEN '0' WHEN delay <= 7 THEN '1-7' WHEN delay <= 30 THEN '8-30'
            WHEN delay <= 365 THEN '31-365' ELSE '366+' END AS delay_band,
       count(*) AS deals, sum(deal_value)::DECIMAL(28, 2) AS won_value, min(won_on) AS oldest_win
FROM wins
GROUP BY ingestion_date, delay_band
