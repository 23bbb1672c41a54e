-- Each deal's first reported win, by win date.
WITH wins AS (
    SELECT won_time::DATE AS ds, deal_value
    FROM staging_deals
    WHERE deal_id IS NOT NULL AND won_time IS NOT NULL AND deal_value > 0
    QUALIFY row_number() OVER (
        PARTITION BY deal_id ORDER BY ingestion_date, staging_raw_id DESC, deal_value DESC, won_time DESC) = 1
)
SELECT ds, count(*) AS deals, sum(deal_value)::DECIMAL(28, 2) AS won_value FROM wins GROUP BY ds
