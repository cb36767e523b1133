WITH {{current_reviews}},
f AS (
    SELECT sku, comment,
           comment IS NULL AS n,
           comment = '' AS e,
           comment <> '' AND regexp_full_match(comment, '{{space}}*') AS b,
           NOT regexp_full_match(comment, '{{space}}*')
             AND len(list_filter(regexp_split_to_array(
                   regexp_replace(comment, '^{{space}}+|{{space}}+$', '', 'g'), '{{space}}+'),
                   lambda x: x <> '')) BETWEEN 1 AND 3 AS s
    FROM current_reviews WHERE sku IS NOT NULL
)
SELECT sku, count(*),
       CAST(sum(CASE WHEN n THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN e THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN b THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN s THEN 1 ELSE 0 END) AS BIGINT),
       sum(CASE WHEN coalesce(n OR e OR b OR s, false) THEN 0 ELSE 1 END) / count(*)
FROM f GROUP BY sku
