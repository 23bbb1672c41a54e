-- The days from 2020 through the latest staged date that the calendar lacks.
WITH days AS (
    SELECT unnest(generate_series(DATE '2020-01-01', max(ingestion_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM staging_deals
)
SELECT (SELECT greatest(max(date_sk_pk), 0) FROM dim_date) + row_number() OVER (ORDER BY full_date) AS date_sk_pk,
       full_date, year(full_date) AS year, quarter(full_date) AS quarter, month(full_date) AS month,
       day(full_date) AS day, dayname(full_date) AS day_name, monthname(full_date) AS month_name,
       strftime(full_date, '%U')::BIGINT AS week, isodow(full_date) >= 6 AS is_weekend
FROM days ANTI JOIN dim_date USING (full_date)
