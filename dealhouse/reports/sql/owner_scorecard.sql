-- Each owner's outcomes per year of creation, ranked within the year by won value.
WITH years AS (
    SELECT coalesce(owner_id_fk, -1) AS owner_id_fk, coalesce(year(deal_created_date), -1)::INTEGER AS year,
           count(won_time) AS won_deals, count(lost_reason) FILTER (won_time IS NULL) AS lost_deals,
           count(*) - won_deals - lost_deals AS open_deals,
           won_deals / nullif(won_deals + lost_deals, 0) AS win_rate,
           coalesce(sum(deal_value) FILTER (won_time IS NOT NULL AND deal_value > 0), 0)::DECIMAL(28, 2) AS won_value
    FROM fact_deals WHERE deal_id_sk_pk <> -2 GROUP BY 1, 2
)
SELECT owner_id_fk, year,
       (SELECT coalesce(min(owner), 'Unknown') FROM dim_owners WHERE owner_id_sk_pk = owner_id_fk) AS owner,
       won_deals, lost_deals, open_deals, win_rate, won_value,
       rank() OVER (PARTITION BY year ORDER BY won_value DESC) AS year_rank
FROM years
