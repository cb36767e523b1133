WITH d AS (SELECT DISTINCT * FROM reviews WHERE review_date IS NOT NULL),
l AS (SELECT CAST(CAST(ingested_at AS DATE) - review_date AS BIGINT) AS lag_days, count(*) AS rows
      FROM d GROUP BY 1)
SELECT lag_days, rows, lag_days >= 3,
       sum(rows) OVER (ORDER BY lag_days ROWS UNBOUNDED PRECEDING) / sum(rows) OVER ()
FROM l
