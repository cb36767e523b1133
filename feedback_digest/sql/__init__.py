"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

``load(name)`` returns the text of ``<name>.sql``. Each file reads the tables as views named after
them (``reviews``, ``product_list``, ``model_replies``, ``summary_history``, ``stop_terms``).
"""

from __future__ import annotations

from pathlib import Path

from feedback_digest.functions.text import UNICODE_SPACE_CLASS

_HERE = Path(__file__).parent

# Common prefix: current version of every review and the commented ones that can be sampled.
CURRENT_REVIEWS_CTE = """
current_reviews AS (
    SELECT review_id, sku, user_id, rating, comment, review_date, ingested_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY ingested_at DESC NULLS LAST, rating DESC NULLS LAST, comment DESC NULLS LAST,
                     sku DESC NULLS LAST, user_id DESC NULLS LAST, review_date DESC NULLS LAST
        ) AS version_rank
        FROM reviews
    ) WHERE version_rank = 1
),
eligible AS (
    SELECT * FROM current_reviews
    WHERE sku IS NOT NULL AND rating IS NOT NULL AND comment IS NOT NULL
)"""

PROPORTIONAL_SAMPLE_CTE = """
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY sku, rating
                           ORDER BY review_date DESC NULLS LAST, review_id) AS recency_rank,
        count(*) OVER (PARTITION BY sku, rating) AS n
    FROM eligible
),
sample AS (
    SELECT review_id, sku, rating, comment, review_date, recency_rank,
           greatest(1, CAST(round(CAST(n AS DECIMAL(20, 0)) * 0.25, 0) AS BIGINT)) AS quota
    FROM ranked
),
kept AS (SELECT * FROM sample WHERE recency_rank <= quota)"""


STOP_CTE = "stop AS (SELECT DISTINCT lower(term) AS term FROM stop_terms)"

# Distinct letter runs of at least four letters of the NFC-normalised, lower-cased comment.
TERMS_EXPR = ("list_distinct(list_filter(regexp_extract_all(lower(nfc_normalize(comment)), "
              "'\\p{L}+'), lambda x: length(x) >= 4))")

# NFC, lower case, white-space runs made one space, trimmed.
NORMAL_FORM_EXPR = ("regexp_replace(regexp_replace(lower(nfc_normalize(comment)), '{{space}}+', ' ', "
                    "'g'), '^ | $', '', 'g')")


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    text = (text.replace("{{stop}}", STOP_CTE).replace("{{terms}}", TERMS_EXPR)
            .replace("{{normal_form}}", NORMAL_FORM_EXPR))
    return (text.replace("{{current_reviews}}", CURRENT_REVIEWS_CTE)
            .replace("{{proportional_sample}}", PROPORTIONAL_SAMPLE_CTE)
            .replace("{{space}}", UNICODE_SPACE_CLASS.replace("\\\\", "\\")))
