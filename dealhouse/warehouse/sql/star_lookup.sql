-- The lowest matching key of each dimension for the last row of each deal on each date.
WITH last_rows AS (
    SELECT * FROM staging_deals WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingestion_date, deal_id ORDER BY
        staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
        deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
        owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
        industry DESC) = 1
)
SELECT ingestion_date, deal_id AS deal_id_nk,
       (SELECT coalesce(min(organization_id_sk_pk), -1) FROM dim_organizations
        WHERE organization_id_nk = TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT))
            AS organization_sk,
       (SELECT coalesce(min(owner_id_sk_pk), -1) FROM dim_owners
        WHERE owner_id_nk = TRY_CAST(regexp_extract(owner_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS owner_id_fk,
       (SELECT coalesce(min(status_id_sk_pk), -1) FROM dim_deal_status
        WHERE status_id_nk = TRY_CAST(regexp_extract(status_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT)) AS status_id_fk,
       (SELECT coalesce(min(date_sk_pk), -1) FROM dim_date WHERE full_date = deal_created_date::DATE) AS date_fk
FROM last_rows
