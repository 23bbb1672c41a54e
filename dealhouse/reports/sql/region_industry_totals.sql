-- Deals, wins and distinct buyers for every combination of region and industry.
WITH deals AS (
    SELECT coalesce(region, 'Unknown') AS region, coalesce(industry, 'Unknown') AS industry, organization_id_nk,
           CASE WHEN won_time IS NOT NULL AND deal_value > 0 THEN deal_value END AS won
    FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE deal_id_sk_pk <> -2
)
SELECT CASE grouping(region, industry) WHEN 0 THEN 'both' WHEN 1 THEN 'region' WHEN 2 THEN 'industry' ELSE 'total' END
    AS level,
       region, industry, count(*) AS deals, count(won) AS wins,
       count(DISTINCT organization_id_nk) FILTER (won IS NOT NULL) AS buyers,
       coalesce(sum(won), 0)::DECIMAL(28, 2) AS won_value, avg(won)::DOUBLE AS mean_win
FROM deals
GROUP BY CUBE (region, industry)
HAVING count(*) > 0
