WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, sku ORDER BY requested_at DESC, request_id DESC) AS rk,
           count(*) OVER (PARTITION BY run_id, sku) AS attempts
    FROM priced_calls
)
SELECT r.run_id, r.sku, r.attempts,
       (SELECT count(*) FROM model_replies m WHERE m.run_id = r.run_id AND m.sku = r.sku),
       max(CASE WHEN rk = 1 THEN request_id END),
       coalesce(sum(CASE WHEN rk > 1 THEN cost END), 0)
FROM ranked r WHERE attempts > 1 GROUP BY r.run_id, r.sku, r.attempts
