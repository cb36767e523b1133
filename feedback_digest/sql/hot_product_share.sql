WITH per AS (SELECT sku, count(*) AS rows FROM reviews GROUP BY sku),
tot AS (SELECT sum(rows) AS total, count(sku) AS products FROM per),
top AS (SELECT sku, rows FROM per WHERE sku IS NOT NULL ORDER BY rows DESC, sku LIMIT 1)
SELECT top.sku, top.rows, CAST(tot.total AS BIGINT), top.rows / tot.total AS share, tot.products
FROM top, tot
