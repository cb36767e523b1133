"""Estimated reviewers of products. All reviews are made up."""

import re

from feedback_digest.operators import reports


def test_products_with_few_reviewers_need_little_memory(spark, capsys):
    # Product n has n reviewers, each with two reviews, and one review without an account.
    rows = spark.range(60).selectExpr("concat('P', id) AS sku", "explode(sequence(0, 2 * id)) AS n", "id") \
        .selectExpr("sku", "if(n = 0, NULL, n % id) AS user_id")
    estimated = reports.approx_distinct_reviewers(rows)
    assert {r.sku: (r.reviews, r.reviewers) for r in estimated.collect()} == \
        {f"P{n}": (2 * n + 1, float(n)) for n in range(60)}
    estimated.explain("formatted")
    sent = [int(n) for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)]
    assert sent and max(sent) < 10  # no buffer of fixed size for each product
