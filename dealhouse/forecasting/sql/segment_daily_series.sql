-- The wins of each region and industry on every day from its first win to its last.
WITH won AS (
    SELECT coalesce(region, 'Unknown') AS region, coalesce(industry, 'Unknown') AS industry, won_time AS ds, deal_value
    FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE won_time IS NOT NULL AND deal_value > 0
), days AS (
    SELECT region, industry, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds
    FROM won GROUP BY region, industry
)
SELECT region, industry, ds, count(deal_value) AS wins, coalesce(sum(deal_value), 0)::DOUBLE AS y
FROM days LEFT JOIN won USING (region, industry, ds)
GROUP BY region, industry, ds
