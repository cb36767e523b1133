WITH {{current_reviews}},
{{stop}},
terms AS (
    SELECT review_id, unnest({{terms}}) AS term FROM current_reviews WHERE comment IS NOT NULL
),
counts AS (
    SELECT term, count(*) AS reviews FROM terms WHERE term NOT IN (SELECT term FROM stop)
    GROUP BY term
)
SELECT term, reviews FROM counts ORDER BY reviews DESC, term LIMIT 100
