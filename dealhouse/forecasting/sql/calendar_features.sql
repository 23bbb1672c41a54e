-- Each region's series and the week after it, with day of month, month and weekday.
WITH wins AS (
    SELECT coalesce(region, 'Unknown') AS region, won_time AS ds, deal_value
    FROM fact_deals LEFT JOIN dim_organizations ON organization_sk = organization_id_sk_pk
    WHERE won_time IS NOT NULL AND deal_value > 0
), days AS (
    SELECT region, max(ds) AS last_ds, unnest(generate_series(min(ds), max(ds) + 7, INTERVAL 1 DAY))::DATE AS ds
    FROM wins GROUP BY region
)
SELECT region, ds, greatest(ds - last_ds, 0)::INTEGER AS days_ahead,
       day(ds)::INTEGER AS day, month(ds)::INTEGER AS month, (isodow(ds) - 1)::INTEGER AS weekday,
       CASE WHEN ds <= last_ds THEN coalesce(sum(deal_value), 0)::DOUBLE END AS y
FROM days LEFT JOIN wins USING (region, ds)
GROUP BY region, ds, last_ds
