-- Deals and wins rolled up over the calendar of their creation.
WITH deals AS (
    SELECT coalesce(year, -1) AS year, coalesce(quarter, -1) AS quarter, coalesce(month, -1) AS month,
           CASE WHEN won_time IS NOT NULL AND deal_value > 0 THEN deal_value END AS won
    FROM fact_deals LEFT JOIN dim_date ON date_fk = date_sk_pk
    WHERE deal_id_sk_pk <> -2
)
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year'
    ELSE 'total' END AS level,
       year, quarter, month, count(*) AS deals, count(won) AS wins, coalesce(sum(won), 0)::DECIMAL(28, 2) AS won_value
FROM deals
GROUP BY ROLLUP (year, quarter, month)
HAVING count(*) > 0
