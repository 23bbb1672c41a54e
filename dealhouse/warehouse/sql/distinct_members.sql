-- Per dimension: the distinct members that staging names, those not stored yet, and the next free key.
SELECT 'dim_products' AS table_name, count(DISTINCT name) AS staged_members,
       count(DISTINCT name) FILTER (product IS NULL) AS new_members,
       (SELECT greatest(max(product_sk_pk), 0) + 1 FROM dim_products) AS next_key
FROM (SELECT regexp_replace(item, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS name
      FROM (SELECT unnest(string_split(product_name, ',')) AS item FROM staging_deals))
LEFT JOIN dim_products ON name = product
UNION ALL
SELECT 'dim_owners', count(DISTINCT id), count(DISTINCT id) FILTER (owner_id_nk IS NULL),
       (SELECT greatest(max(owner_id_sk_pk), 0) + 1 FROM dim_owners)
FROM (SELECT TRY_CAST(regexp_extract(owner_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
      FROM staging_deals WHERE owner IS NOT NULL)
LEFT JOIN dim_owners ON id = owner_id_nk
UNION ALL
SELECT 'dim_deal_status', count(DISTINCT id), count(DISTINCT id) FILTER (status_id_nk IS NULL),
       (SELECT greatest(max(status_id_sk_pk), 0) + 1 FROM dim_deal_status)
FROM (SELECT TRY_CAST(regexp_extract(status_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
      FROM staging_deals WHERE status IS NOT NULL)
LEFT JOIN dim_deal_status ON id = status_id_nk
UNION ALL
SELECT 'dim_organizations', count(DISTINCT id), count(DISTINCT id) FILTER (organization_id_nk IS NULL),
       (SELECT greatest(max(organization_id_sk_pk), 0) + 1 FROM dim_organizations)
FROM (SELECT TRY_CAST(regexp_extract(organization_id, '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS id
      FROM staging_deals)
LEFT JOIN dim_organizations ON id = organization_id_nk
UNION ALL
SELECT 'dim_date', count(DISTINCT ds), count(DISTINCT ds) FILTER (full_date IS NULL),
       (SELECT greatest(max(date_sk_pk), 0) + 1 FROM dim_date)
FROM (SELECT unnest(generate_series(DATE '2020-01-01', max(ingestion_date), INTERVAL 1 DAY))::DATE AS ds
      FROM staging_deals)
LEFT JOIN dim_date ON ds = full_date
