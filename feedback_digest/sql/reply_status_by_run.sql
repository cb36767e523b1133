SELECT run_id, status, count(*), count(*) / sum(count(*)) OVER (PARTITION BY run_id)
FROM priced_calls GROUP BY run_id, status
