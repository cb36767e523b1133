SELECT run_id, model, count(*), count(*) FILTER (WHERE status = 'call_error'),
       count(*) FILTER (WHERE status = 'parse_error'),
       CAST(coalesce(sum(prompt_tokens), 0) AS BIGINT), CAST(coalesce(sum(completion_tokens), 0) AS BIGINT),
       sum(cost), count(DISTINCT sku)
FROM priced_calls GROUP BY run_id, model
