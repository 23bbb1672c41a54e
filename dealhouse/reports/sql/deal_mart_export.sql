-- Every deal with its dimension attributes and its sorted product names.
WITH lists AS (
    SELECT deal_id_fk, string_agg(product, ', ' ORDER BY product) AS products, count(*) AS product_count
    FROM bridge_deal_product JOIN dim_products ON product_id_fk = product_sk_pk
    GROUP BY deal_id_fk
)
SELECT deal_id_sk_pk, deal_id_nk, deal_value, won_time,
       coalesce(region, 'Unknown') AS region, coalesce(industry, 'Unknown') AS industry,
       coalesce(employee_count, 'Unknown') AS employee_count, coalesce(status, 'Unknown') AS status,
       (SELECT coalesce(min(owner), 'Unknown') FROM dim_owners WHERE owner_id_sk_pk = owner_id_fk) AS owner,
       year AS created_year, quarter AS created_quarter, products, coalesce(product_count, 0) AS product_count
FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
LEFT JOIN dim_deal_status ON status_id_fk = status_id_sk_pk
LEFT JOIN dim_date ON date_fk = date_sk_pk
LEFT JOIN lists ON deal_id_fk = deal_id_sk_pk
WHERE deal_id_sk_pk <> -2
