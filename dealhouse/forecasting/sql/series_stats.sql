-- The range, sum and density of each region's wins.
WITH wins AS (
    SELECT coalesce(region, 'Unknown') AS name, won_time, deal_value,
           won_time - lag(won_time) OVER (PARTITION BY name ORDER BY won_time) - 1 AS gap
    FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE won_time IS NOT NULL AND deal_value > 0
)
SELECT name AS region, min(won_time) AS first_ds, max(won_time) AS last_ds, last_ds - first_ds + 1 AS series_days,
       sum(deal_value)::DECIMAL(28, 2) AS series_total, count(DISTINCT won_time) AS win_days,
       greatest(max(gap), 0) AS longest_gap
FROM wins
GROUP BY name
