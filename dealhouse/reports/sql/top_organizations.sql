-- The ten organizations with the most won value in each region and year.
WITH buyers AS (
    SELECT region, year(won_time)::INTEGER AS year, organization_id_nk, sum(deal_value)::DECIMAL(28, 2) AS won_value
    FROM fact_deals JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE won_time IS NOT NULL AND deal_value > 0 AND organization_id_nk IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT region, year, (row_number() OVER (market ORDER BY won_value DESC, organization_id_nk))::INTEGER AS place,
       organization_id_nk, won_value, won_value::DOUBLE / (sum(won_value) OVER market)::DOUBLE AS share
FROM buyers
WINDOW market AS (PARTITION BY region, year)
QUALIFY place <= 10
