-- The first version of each unseen deal, with its new key and the lowest matching key of each dimension.
WITH first_rows AS (
    SELECT * FROM staging_deals WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY ingestion_date,
        staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
        deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
        owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
        industry DESC) = 1
)
SELECT (SELECT greatest(max(deal_id_sk_pk), 0) FROM fact_deals)
           + row_number() OVER (ORDER BY ingestion_date, deal_id) AS deal_id_sk_pk,
       deal_id AS deal_id_nk, product_amount, product_quantity, deal_value,
       won_time::DATE AS won_time, deal_created_date::DATE AS deal_created_date, lost_reason,
       (SELECT coalesce(min(organization_id_sk_pk), -1) FROM dim_organizations
        WHERE organization_id_nk = TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT))
            AS organization_sk,
       (SELECT coalesce(min(owner_id_sk_pk), -1) FROM dim_owners
        WHERE owner_id_nk = TRY_CAST(regexp_extract(owner_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS owner_id_fk,
       (SELECT coalesce(min(status_id_sk_pk), -1) FROM dim_deal_status
        WHERE status_id_nk = TRY_CAST(regexp_extract(status_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS status_id_fk,
       (SELECT coalesce(min(date_sk_pk), -1) FROM dim_date WHERE full_date = deal.deal_created_date::DATE) AS date_fk
FROM first_rows AS deal ANTI JOIN fact_deals ON deal_id = deal_id_nk
