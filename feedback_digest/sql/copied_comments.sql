WITH {{current_reviews}},
t AS (
    SELECT *, {{normal_form}} AS text FROM current_reviews WHERE comment IS NOT NULL
),
w AS (
    SELECT *, CASE WHEN text = '' THEN 0 ELSE len(string_split(text, ' ')) END AS words FROM t
)
SELECT text, count(DISTINCT user_id) AS users, count(DISTINCT sku) AS products,
       count(*) AS reviews, avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating
FROM w WHERE words >= 5
GROUP BY text
HAVING count(DISTINCT user_id) >= 3 AND count(DISTINCT sku) >= 2
