-- The last row of each deal on each ingestion date.
SELECT *, count(*) OVER (PARTITION BY ingestion_date, deal_id) AS staged_rows
FROM staging_deals
WHERE deal_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingestion_date, deal_id ORDER BY
    staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
    deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
    owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
    industry DESC) = 1
