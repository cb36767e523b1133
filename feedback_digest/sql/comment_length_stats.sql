WITH {{current_reviews}}
SELECT sku, count(*), avg(length(comment)), CAST(max(length(comment)) AS BIGINT),
       CAST(sum(CASE WHEN length(comment) > 2000 THEN 1 ELSE 0 END) AS BIGINT),
       avg(len(list_filter(regexp_split_to_array(comment, '{{space}}+'), lambda x: x <> '')))
FROM current_reviews WHERE sku IS NOT NULL AND comment IS NOT NULL GROUP BY sku
