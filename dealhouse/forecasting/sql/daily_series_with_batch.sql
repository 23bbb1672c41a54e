-- The daily sums of the stored wins and of the raw wins of the latest staged date.
WITH wins AS (
    SELECT won_time AS ds, deal_value, false AS is_raw FROM fact_deals WHERE won_time IS NOT NULL AND deal_value > 0
    UNION ALL
    SELECT won_time::DATE, deal_value, true FROM staging_deals
    WHERE won_time IS NOT NULL AND deal_value > 0 AND ingestion_date = (SELECT max(ingestion_date) FROM staging_deals)
)
SELECT ds,
       coalesce(sum(deal_value) FILTER (NOT is_raw), 0)::DECIMAL(28, 2) AS history_value,
       coalesce(sum(deal_value) FILTER (is_raw), 0)::DECIMAL(28, 2) AS batch_value,
       coalesce(sum(deal_value), 0)::DOUBLE AS y
FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM wins)
LEFT JOIN wins USING (ds)
GROUP BY ds
