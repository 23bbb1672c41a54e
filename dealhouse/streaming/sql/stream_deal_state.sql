-- Each deal's latest row, and when and how often it was staged.
SELECT deal_id, status, deal_value, won_time, lost_reason,
       min(ingestion_date) OVER deal AS first_seen, ingestion_date AS last_seen, count(*) OVER deal AS rows_seen
FROM staging_deals
WHERE deal_id IS NOT NULL
WINDOW deal AS (PARTITION BY deal_id)
QUALIFY row_number() OVER (deal ORDER BY ingestion_date DESC,
    staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
    deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
    owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
    industry DESC) = 1
