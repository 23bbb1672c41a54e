-- For every day, the deals whose latest version up to that day is open.
WITH versions AS (
    SELECT * FROM staging_deals WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id, ingestion_date ORDER BY
        staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
        deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
        owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
        industry DESC) = 1
), days AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE AS ds
        FROM staging_deals
), states AS (
    SELECT ds, ingestion_date, deal_value, won_time IS NULL AND lost_reason IS NULL AS is_open
    FROM days JOIN versions ON ingestion_date <= ds
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY ds, deal_id)
)
SELECT ds, count(*) FILTER (is_open) AS open_deals,
       coalesce(sum(deal_value) FILTER (is_open AND deal_value > 0), 0)::DECIMAL(28, 2) AS open_value,
       count(*) FILTER (is_open AND ds - ingestion_date > 14) AS quiet_deals
FROM days LEFT JOIN states USING (ds)
GROUP BY ds
