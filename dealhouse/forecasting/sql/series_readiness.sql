-- The range, density and sum of each organization's wins, and how many models that much history allows.
WITH wins AS (
    SELECT organization_sk, won_time, deal_value,
           won_time - lag(won_time) OVER (PARTITION BY organization_sk ORDER BY won_time) - 1 AS gap
    FROM fact_deals WHERE won_time IS NOT NULL AND deal_value > 0
)
SELECT organization_id_sk_pk AS organization_sk, min(won_time) AS first_ds, max(won_time) AS last_ds,
       coalesce(last_ds - first_ds + 1, 0) AS series_days, count(DISTINCT won_time) AS win_days,
       greatest(max(gap), 0) AS longest_gap, coalesce(sum(deal_value), 0)::DECIMAL(28, 2) AS total,
       (CASE WHEN series_days >= 14 THEN 3 ELSE least(series_days, 2) END)::INTEGER AS usable_models
FROM dim_organizations LEFT JOIN wins ON wins.organization_sk = organization_id_sk_pk
GROUP BY organization_id_sk_pk
