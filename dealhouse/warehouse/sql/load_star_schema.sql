-- The added deals with the dimension values that were known on the day each one was loaded.
WITH staged AS (
    SELECT *,
           TRY_CAST(regexp_extract(owner_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS owner_id_nk,
           TRY_CAST(regexp_extract(status_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS status_id_nk,
           TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS organization_id_nk
    FROM staging_deals
), first_rows AS (
    SELECT * FROM staged WHERE deal_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY deal_id ORDER BY ingestion_date,
        staging_raw_id DESC, product_name DESC, product_amount DESC, product_quantity DESC, deal_value DESC,
        deal_created_date DESC, won_time DESC, lost_reason DESC, status_id DESC, status DESC, owner_id DESC,
        owner DESC, organization_id DESC, won_deals DESC, lost_deals DESC, region DESC, employee_count DESC,
        industry DESC) = 1
), added AS (
    SELECT *, (SELECT greatest(max(deal_id_sk_pk), 0) FROM fact_deals)
           + row_number() OVER (ORDER BY ingestion_date, deal_id) AS deal_id_sk_pk
    FROM first_rows ANTI JOIN fact_deals ON deal_id = deal_id_nk
), links AS (
    SELECT deal_id, count(DISTINCT regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS product_links
    FROM (SELECT deal_id, unnest(string_split(product_name, ',')) AS item FROM staging_deals)
    GROUP BY deal_id
), owners AS (
    SELECT owner_id_nk, (SELECT min(owner) FROM dim_owners WHERE owner_id_sk_pk = lowest) AS owner, NULL::DATE AS since
    FROM (SELECT owner_id_nk, min(owner_id_sk_pk) AS lowest FROM dim_owners GROUP BY owner_id_nk)
    UNION ALL
    SELECT owner_id_nk, first(owner ORDER BY ingestion_date, staging_raw_id DESC, owner DESC), min(ingestion_date)
    FROM staged ANTI JOIN dim_owners USING (owner_id_nk) WHERE owner IS NOT NULL GROUP BY owner_id_nk
), statuses AS (
    SELECT status_id_nk, arg_min(status, status_id_sk_pk) AS status, NULL::DATE AS since
    FROM dim_deal_status GROUP BY status_id_nk
    UNION ALL
    SELECT status_id_nk, first(status ORDER BY ingestion_date, staging_raw_id DESC, status DESC), min(ingestion_date)
    FROM staged ANTI JOIN dim_deal_status USING (status_id_nk) WHERE status IS NOT NULL GROUP BY status_id_nk
), organizations AS (
    SELECT organization_id_nk, arg_min(region, organization_id_sk_pk) AS region
    FROM dim_organizations GROUP BY organization_id_nk
    UNION ALL
    SELECT organization_id_nk,
           coalesce(first(region ORDER BY ingestion_date, staging_raw_id DESC, region DESC), 'Unknown')
    FROM staged ANTI JOIN dim_organizations USING (organization_id_nk) GROUP BY organization_id_nk
)
SELECT deal_id AS deal_id_nk, deal_id_sk_pk, ingestion_date AS added_on, deal_value, won_time::DATE AS won_time,
       organization_id_nk, organizations.region, owners.owner, statuses.status,
       CASE WHEN deal_created_date::DATE BETWEEN DATE '2020-01-01' AND ingestion_date
                 OR deal_created_date::DATE IN (SELECT full_date FROM dim_date)
            THEN deal_created_date::DATE END AS full_date,
       coalesce(product_links, 0) AS product_links
FROM added
LEFT JOIN links USING (deal_id)
LEFT JOIN organizations USING (organization_id_nk)
LEFT JOIN owners ON owners.owner_id_nk = added.owner_id_nk AND (owners.since > ingestion_date) IS NOT TRUE
LEFT JOIN statuses ON statuses.status_id_nk = added.status_id_nk AND (statuses.since > ingestion_date) IS NOT TRUE
