-- Fact rows whose win date, value or lost reason differs from the deal's latest staged row.
WITH latest_rows AS (
    SELECT * FROM staging_deals WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY ingestion_date DESC,
        staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
        deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
        owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
        industry DESC) = 1
)
SELECT deal_id_sk_pk, deal_id_nk, ingestion_date AS last_seen,
       fact.won_time AS stored_won_time, latest.won_time::DATE AS staged_won_time,
       fact.deal_value AS stored_value, latest.deal_value AS staged_value,
       fact.lost_reason IS DISTINCT FROM latest.lost_reason AS reason_changed,
       (if(staged_won_time IS NOT NULL AND staged_value > 0, staged_value, 0)
        - if(stored_won_time IS NOT NULL AND stored_value > 0, stored_value, 0))::DECIMAL(18, 2) AS missed_won_value
FROM fact_deals AS fact JOIN latest_rows AS latest ON deal_id = deal_id_nk
WHERE reason_changed OR stored_won_time IS DISTINCT FROM staged_won_time OR stored_value IS DISTINCT FROM staged_value
