-- Each organization's win days, with the sums over its own earlier days.
WITH days AS (
    SELECT coalesce(organization_sk, -1) AS organization_sk, won_time AS ds,
           sum(deal_value)::DECIMAL(28, 2) AS day_value
    FROM fact_deals WHERE won_time IS NOT NULL AND deal_value > 0 GROUP BY 1, 2
)
SELECT days.*,
       (sum(past.day_value) FILTER (days.ds - past.ds < 7))::DECIMAL(28, 2) AS value_7d,
       (sum(past.day_value) FILTER (days.ds - past.ds < 28))::DECIMAL(28, 2) AS value_28d,
       (sum(past.day_value) FILTER (year(days.ds) = year(past.ds)))::DECIMAL(28, 2) AS value_ytd,
       min(nullif(days.ds - past.ds, 0))::INTEGER AS days_since_previous
FROM days JOIN days AS past ON past.organization_sk = days.organization_sk AND past.ds <= days.ds
GROUP BY ALL
