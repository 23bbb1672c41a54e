-- Buyers and their won value per region and year, by how each buyer moved since the year before.
WITH years AS (
    SELECT organization_id_nk, year(won_time)::INT AS year, sum(deal_value) AS total
    FROM fact_deals JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE won_time IS NOT NULL AND deal_value > 0 AND organization_id_nk IS NOT NULL
    GROUP BY ALL
), buyers AS (
    SELECT organization_id_nk, arg_min(region, organization_id_sk_pk) AS region, min(year) AS first_year
    FROM dim_organizations JOIN years USING (organization_id_nk) GROUP BY organization_id_nk
), pairs AS (
    SELECT organization_id_nk, year, total, prior
    FROM years
    FULL JOIN (SELECT organization_id_nk, year + 1 AS year, total AS prior FROM years) USING (organization_id_nk, year)
)
SELECT region, year,
       CASE WHEN year = first_year THEN 'new' WHEN prior IS NULL THEN 'returned' WHEN total IS NULL THEN 'lapsed'
            WHEN total > prior THEN 'grown' WHEN total < prior THEN 'shrunk' ELSE 'flat' END AS movement,
       count(*) AS buyers,
       coalesce(sum(prior), 0)::DECIMAL(28, 2) AS prior_value,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS won_value
FROM pairs JOIN buyers USING (organization_id_nk)
WHERE year <= (SELECT max(year) FROM years)
GROUP BY region, year, movement
