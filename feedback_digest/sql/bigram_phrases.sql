WITH {{current_reviews}},
{{stop}},
words AS (
    SELECT review_id, regexp_extract_all(lower(nfc_normalize(comment)), '\p{L}+') AS w
    FROM current_reviews WHERE comment IS NOT NULL
),
pairs AS (
    SELECT review_id, unnest(list_transform(range(1, len(w)), lambda i: [w[i], w[i + 1]])) AS p FROM words
),
kept AS (
    SELECT DISTINCT review_id, p[1] || ' ' || p[2] AS phrase FROM pairs
    WHERE length(p[1]) >= 3 AND length(p[2]) >= 3
      AND p[1] NOT IN (SELECT term FROM stop) AND p[2] NOT IN (SELECT term FROM stop)
),
counts AS (SELECT phrase, count(*) AS reviews FROM kept GROUP BY phrase)
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY reviews DESC, phrase) AS BIGINT) AS rank, phrase, reviews
    FROM counts
) WHERE rank <= 50
