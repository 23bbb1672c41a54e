-- Table sizes around two passes over the log: only the first adds to the star, while staging doubles.
WITH staged AS (
    SELECT *,
           TRY_CAST(regexp_extract(owner_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS owner_id_nk,
           TRY_CAST(regexp_extract(status_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS status_id_nk,
           TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS organization_id_nk
    FROM staging_deals
), listed AS (
    SELECT deal_id, ingestion_date, regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS product
    FROM (SELECT *, unnest(string_split(product_name, ',')) AS item FROM staging_deals)
), days AS (
    SELECT ingestion_date, unnest(generate_series(DATE '2020-01-01', ingestion_date, INTERVAL 1 DAY))::DATE AS full_date
    FROM (SELECT DISTINCT ingestion_date FROM staging_deals)
), new_deals AS (
    SELECT deal_id, min(ingestion_date) AS added_on
    FROM staged ANTI JOIN fact_deals ON deal_id = deal_id_nk
    WHERE deal_id IS NOT NULL GROUP BY deal_id
), new_products AS (
    SELECT product, min(ingestion_date) AS added_on FROM listed ANTI JOIN dim_products USING (product) GROUP BY product
), deal_keys AS (
    SELECT deal_id_nk AS deal_id, deal_id_sk_pk AS deal_id_fk FROM fact_deals
    UNION ALL
    SELECT deal_id, (SELECT greatest(max(deal_id_sk_pk), 0) FROM fact_deals)
        + row_number() OVER (ORDER BY added_on, deal_id)
    FROM new_deals
), product_keys AS (
    SELECT product, product_sk_pk AS product_id_fk FROM dim_products
    UNION ALL
    SELECT product, (SELECT greatest(max(product_sk_pk), 0) FROM dim_products)
        + row_number() OVER (ORDER BY added_on, product)
    FROM new_products
), added (table_name, added_on) AS (
    SELECT 'dim_owners', min(ingestion_date) FROM staged ANTI JOIN dim_owners USING (owner_id_nk)
    WHERE owner_id_nk IS NOT NULL AND owner IS NOT NULL GROUP BY owner_id_nk
    UNION ALL
    SELECT 'dim_deal_status', min(ingestion_date) FROM staged ANTI JOIN dim_deal_status USING (status_id_nk)
    WHERE status_id_nk IS NOT NULL AND status IS NOT NULL GROUP BY status_id_nk
    UNION ALL
    SELECT 'dim_organizations', min(ingestion_date) FROM staged ANTI JOIN dim_organizations USING (organization_id_nk)
    WHERE organization_id_nk IS NOT NULL GROUP BY organization_id_nk
    UNION ALL
    SELECT 'dim_date', min(ingestion_date) FROM days ANTI JOIN dim_date USING (full_date) GROUP BY full_date
    UNION ALL
    SELECT 'dim_products', added_on FROM new_products
    UNION ALL
    SELECT 'fact_deals', added_on FROM new_deals
    UNION ALL
    SELECT 'bridge_deal_product', min(ingestion_date)
    FROM listed JOIN deal_keys USING (deal_id) JOIN product_keys USING (product)
    ANTI JOIN bridge_deal_product USING (deal_id_fk, product_id_fk)
    GROUP BY deal_id_fk, product_id_fk
), stored (table_name, rows_before) AS (
    SELECT 'dim_owners', count(*) FROM dim_owners
    UNION ALL SELECT 'dim_products', count(*) FROM dim_products
    UNION ALL SELECT 'dim_organizations', count(*) FROM dim_organizations
    UNION ALL SELECT 'dim_deal_status', count(*) FROM dim_deal_status
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'fact_deals', count(*) FROM fact_deals
    UNION ALL SELECT 'bridge_deal_product', count(*) FROM bridge_deal_product
)
SELECT table_name, rows_before, rows_before + count(added_on) AS rows_after_first,
       rows_before + count(added_on) AS rows_after_second
FROM stored LEFT JOIN added USING (table_name)
GROUP BY table_name, rows_before
UNION ALL
SELECT 'staging_deals', 0, count(*), 2 * count(*) FROM staging_deals
