-- The smoothing recursion for every owner and candidate, one day per step; the least squared error wins.
WITH RECURSIVE wins AS (
    SELECT coalesce(owner_id_fk, -1) AS owner_id_fk, won_time AS ds, sum(deal_value)::DOUBLE AS total
    FROM fact_deals WHERE won_time IS NOT NULL AND deal_value > 0 GROUP BY 1, 2
), days AS (
    SELECT owner_id_fk, unnest(generate_series(min(ds), max(ds), INTERVAL 1 DAY))::DATE AS ds, min(ds) AS first_ds,
           max(ds) - min(ds) + 1 AS n
    FROM wins GROUP BY owner_id_fk HAVING n >= 14
), series AS MATERIALIZED (
    SELECT owner_id_fk, ds - first_ds AS t, n, ds,
           coalesce(total, 0) AS y FROM days LEFT JOIN wins USING (owner_id_fk, ds)
), starts AS (
    SELECT owner_id_fk, n, max(ds) + 1 AS ds, list(y ORDER BY t) FILTER (t < 14) AS head,
           (avg(y) FILTER (t BETWEEN 7 AND 13) - avg(y) FILTER (t < 7)) / 7 AS b, avg(y) FILTER (t < 7) - 4 * b AS l
    FROM series GROUP BY owner_id_fk, n
), steps AS (
    SELECT owner_id_fk, n, ds, alpha, beta, gamma, 0::BIGINT AS t, l, b,
           [((head[i] - l - i * b) + (head[i + 7] - l - (i + 7) * b)) / 2 FOR i IN range(1, 8)] AS s, 0::DOUBLE AS sse
    FROM starts, unnest([0.05, 0.2, 0.5]::DOUBLE[]) AS alphas (alpha), unnest([0.01, 0.1]::DOUBLE[]) AS betas (beta),
         unnest([0.05, 0.3]::DOUBLE[]) AS gammas (gamma)
    UNION ALL
    SELECT owner_id_fk, n, ds, alpha, beta, gamma, t + 1, l + (b + alpha * e), b + alpha * beta * e,
           list_append(s[2:], s[1] + gamma * e), sse + e * e
    FROM (SELECT steps.*, y - l - b - s[1] AS e FROM steps JOIN series USING (owner_id_fk, t))
)
SELECT owner_id_fk, alpha, beta, gamma, sse, ds, greatest(l + b + s[1], 0) AS yhat
FROM steps
WHERE t = n
QUALIFY row_number() OVER (PARTITION BY owner_id_fk ORDER BY sse, alpha, beta, gamma) = 1
