WITH {{current_reviews}},
normal AS (
    SELECT DISTINCT {{normal_form}} AS text FROM current_reviews WHERE comment IS NOT NULL
),
texts AS (
    SELECT text, string_split(text, ' ') AS w FROM normal
    WHERE text <> '' AND len(string_split(text, ' ')) >= 8
),
shingles AS (
    SELECT DISTINCT text, array_to_string(w[i:i + 2], ' ') AS s
    FROM (SELECT text, w, unnest(range(1, len(w) - 1)) AS i FROM texts)
),
sizes AS (SELECT text, count(*) AS n FROM shingles GROUP BY text),
shared AS (
    SELECT a.text AS ta, b.text AS tb, count(*) AS i
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.text < b.text
    GROUP BY a.text, b.text
),
sim AS (
    SELECT ta, tb, round(i / (x.n + y.n - i), 6) AS similarity
    FROM shared JOIN sizes x ON x.text = ta JOIN sizes y ON y.text = tb
)
SELECT ta AS text_a, tb AS text_b, similarity FROM sim WHERE similarity >= 0.7
