-- Each region's won value per Sunday-based week, beside the same week of the year before.
WITH weeks AS (
    SELECT coalesce(region, 'Unknown') AS region, year(won_time)::INTEGER AS year,
           strftime(won_time, '%U')::INTEGER AS week,
           sum(deal_value)::DECIMAL(28, 2) AS won_value,
           coalesce(sum(deal_value) FILTER (isodow(won_time) >= 6), 0)::DECIMAL(28, 2) AS weekend_value
    FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE won_time IS NOT NULL AND deal_value > 0
    GROUP BY 1, 2, 3
)
SELECT weeks.*, coalesce(earlier.won_value, 0) AS prior_value,
       (weeks.won_value - earlier.won_value)::DOUBLE / earlier.won_value::DOUBLE AS growth
FROM weeks
LEFT JOIN weeks AS earlier ON earlier.region = weeks.region AND earlier.week = weeks.week
    AND earlier.year = weeks.year - 1
