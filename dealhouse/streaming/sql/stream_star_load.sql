-- The first version of each unseen deal, with the products of all its versions.
WITH first_rows AS (
    SELECT * FROM staging_deals WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY ingestion_date,
        staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
        deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
        owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
        industry DESC) = 1
), links AS (
    SELECT deal_id, count(DISTINCT regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS product_links
    FROM (SELECT deal_id, unnest(string_split(product_name, ',')) AS item FROM staging_deals)
    GROUP BY deal_id
)
SELECT deal_id AS deal_id_nk,
       (SELECT greatest(max(deal_id_sk_pk), 0) FROM fact_deals)
           + row_number() OVER (ORDER BY ingestion_date, deal_id) AS deal_id_sk_pk,
       deal_value, won_time::DATE AS won_time,
       TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS organization_id_nk,
       coalesce(product_links, 0) AS product_links
FROM first_rows LEFT JOIN links USING (deal_id) ANTI JOIN fact_deals ON deal_id = fact_deals.deal_id_nk
