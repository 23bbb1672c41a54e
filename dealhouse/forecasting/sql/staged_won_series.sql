-- The daily sum of the deals whose first staged version is a win.
WITH first_rows AS (
    SELECT * FROM staging_deals WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY ingestion_date,
        staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
        deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
        owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
        industry DESC) = 1
), wins AS (
    SELECT won_time::DATE AS ds, deal_value FROM first_rows WHERE won_time IS NOT NULL AND deal_value > 0
)
SELECT ds, coalesce(sum(deal_value), 0)::DOUBLE AS y
FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM wins)
LEFT JOIN wins USING (ds)
GROUP BY ds
