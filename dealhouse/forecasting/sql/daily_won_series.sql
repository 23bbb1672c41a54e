-- The sum of the wins on every day from the first win to the last.
WITH wins AS (
    SELECT won_time AS ds, deal_value FROM fact_deals WHERE won_time IS NOT NULL AND deal_value > 0
)
SELECT ds, coalesce(sum(deal_value), 0)::DOUBLE AS y
FROM (SELECT unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds FROM wins)
LEFT JOIN wins USING (ds)
GROUP BY ds
