-- The days from creation to win, by the buyer's size.
WITH cycles AS (
    SELECT coalesce(employee_count, 'Unknown') AS employee_count, won_time - deal_created_date AS days
    FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE won_time >= deal_created_date
)
SELECT employee_count, count(*) AS deals, avg(days) AS mean_days, quantile_cont(days, 0.5) AS median_days,
       quantile_cont(days, 0.9) AS p90_days, max(days)::INTEGER AS max_days
FROM cycles
GROUP BY employee_count
