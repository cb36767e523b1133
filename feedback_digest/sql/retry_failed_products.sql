WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY requested_at DESC, request_id DESC) AS rk,
           count(*) OVER (PARTITION BY sku) AS attempts
    FROM priced_calls WHERE run_id = 'run-2024-01-31'
)
SELECT sku, attempts, request_id, status FROM ranked
WHERE rk = 1 AND status IN ('call_error', 'parse_error')
