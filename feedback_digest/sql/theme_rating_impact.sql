WITH {{current_reviews}},
rated AS (
    SELECT review_id, sku, rating, {{normal_form}} AS text FROM eligible WHERE rating BETWEEN 1 AND 5
),
latest AS (
    SELECT sku, key_themes FROM summary_history
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY summary_date DESC, created_at DESC) = 1
),
named AS (SELECT unnest(key_themes) AS comment FROM latest),
themes AS (SELECT DISTINCT {{normal_form}} AS theme FROM named WHERE {{normal_form}} <> ''),
-- With its words in brackets, a term is found at whole words only; other edges need a closer look.
marked AS (SELECT *, regexp_replace(text, '(\p{L}+)', '<\1>', 'g') AS bracketed FROM rated),
terms AS (SELECT theme, regexp_replace(theme, '(\p{L}+)', '<\1>', 'g') AS bracketed FROM themes),
found AS (
    SELECT r.sku, t.theme, count(*) AS mentions, sum(r.rating) AS stars
    FROM marked r JOIN terms t ON contains(r.bracketed, t.bracketed)
    WHERE (t.bracketed LIKE '<%' AND t.bracketed LIKE '%>')
       OR regexp_matches(r.text, '(^|[^\p{L}])' || regexp_escape(t.theme) || '([^\p{L}]|$)')
    GROUP BY r.sku, t.theme
),
totals AS (SELECT sku, count(*) AS n, sum(rating) AS stars FROM rated GROUP BY sku)
SELECT f.sku, f.theme, f.mentions, t.n - f.mentions AS others, f.stars / f.mentions AS avg_with,
       (t.stars - f.stars) / nullif(t.n - f.mentions, 0) AS avg_without
FROM found f JOIN totals t USING (sku)
