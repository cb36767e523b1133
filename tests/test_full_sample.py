"""A product's whole sample in requests, against a plain loop. All reviews and replies are made up."""

import datetime as dt
import json
import random

from feedback_digest.operators import full_sample
from feedback_digest.plans import digest_jobs, run_jobs
from tables_by_hand import review, write_tables


def plain_parts(comments, budget, separator):
    parts = []
    for comment in comments:
        for k in range(0, max(len(comment), 1), budget):
            piece = comment[k:k + budget]
            if parts and len(separator.join([*parts[-1], piece])) <= budget:
                parts[-1].append(piece)
            else:
                parts.append([piece])
    return parts


def test_parts_equal_a_plain_loop(spark, tmp_path):
    draw = random.Random(5)
    rows = [(sku, n, 5, draw.choice("aé🙂") * draw.choice([0, 0, 1, 4, 9, 20, 21, 40, 63]), draw.choice([None, *(dt.date(2024, 1, d) for d in range(1, 9))]))
            for sku in ("A", "B") for n in range(120)] + [("few", 1, 5, "x", None)]
    sample = spark.createDataFrame(rows, "sku string, review_id long, rating long, comment string, review_date date")
    got = full_sample.text_parts(sample, str(tmp_path / "work"), budget=20, block=7).collect()
    for sku in ("A", "B"):
        own = sorted((r for r in rows if r[0] == sku), key=lambda r: (r[4] is None, -(r[4] or dt.date(2000, 1, 1)).toordinal(), r[1]))
        want = plain_parts([r[3] for r in own], 20, " | ")
        assert [(r.part, r.parts, r.comments, r.text) for r in sorted(got, key=lambda r: r.part) if r.sku == sku] == [
            (n, len(want), len(p), " | ".join(p)) for n, p in enumerate(want, 1)]
    assert {r.sku for r in got} == {"A", "B"}


def test_requests_carry_each_digest(spark, sf0001):
    digests = {r.sku: r.all_comments for r in digest_jobs.review_digests(spark, sf0001).collect()}
    got = run_jobs.full_sample_requests(spark, sf0001).collect()
    assert {r.sku for r in got} == set(digests)
    for r in got:
        assert len(r.text) <= 2000 and r.text in digests[r.sku] and r.text in r.messages[1]["content"]
        assert r.parts > 1 or r.text == digests[r.sku]


def test_replies_become_one_analysis(spark, tmp_path):
    def model_of_one_theme():
        """A made-up model that always names the same theme."""
        answer = {"global_analysis": "Fine", "positive_summary": "", "negative_summary": "", "key_themes": ["long", "all"],
                  "sentiment_distribution": {"positif": 2}, "improvement_suggestions": "", "standout_features": []}
        return lambda messages, **settings: (json.dumps(answer), 1, 1)

    rows = [review(n, comment="x" * 1990 if n > 8 else "text", day=dt.date(2024, 1, n)) for n in range(1, 29)]
    folder = write_tables(spark, tmp_path / "t", reviews=rows)
    (row,) = run_jobs.full_sample_analyses(spark, folder, model_of_one_theme, "m").collect()
    assert (row.sku, row.global_analysis, row.key_themes, row.standout_features) == ("A", "Fine", ["all", "long"], [])
    assert json.loads(row.sentiment_distribution)["positif"] == 14
