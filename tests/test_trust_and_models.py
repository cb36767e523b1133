"""Trust-weighted samples, model comparisons and backfilled summaries on small tables. All reviews and
replies are made up."""

import datetime as dt
import json

import pytest

from feedback_digest.operators import sampling
from feedback_digest.plans import mining_jobs, run_jobs
from tables_by_hand import review, write_tables

D = dt.datetime
LONG = "one two three four five six seven eight nine ten eleven twelve"


def test_copying_accounts_lose_trust(spark, tmp_path):
    rows = [review(n, comment=f"own text {n}", day=dt.date(2024, 1, 1), user=1) for n in range(4)]
    rows += [review(10, comment=LONG, user=2), review(11, comment=LONG.upper(), user=3), review(12, comment="short", user=3),
             review(13, comment=LONG), review(14, comment=LONG.replace("twelve", "12"), user=4), review(15, comment=None, user=3)]
    folder = write_tables(spark, tmp_path / "t", reviews=rows)
    got = mining_jobs.trust_weighted_sample(spark, folder).collect()
    assert {r.user_id for r in got} <= {1, 3, None}  # 2 and 4 only repeat others
    assert {r.admitted for r in got} <= {5, 6} and {r.quota for r in got} <= {1, 2}
    assert all(r.trust == 1 for r in got if r.user_id != 3)


def test_admission_follows_trust(spark):
    rows = spark.range(20_000).selectExpr("id AS review_id", "id % 4 AS user_id")
    trust = spark.createDataFrame([(0, 0.0), (1, 0.3), (2, 0.9)], "user_id long, trust double")
    first, again, other = (sampling.admitted_by_trust(rows, trust, seed) for seed in (1, 1, 2))
    n = {r.user_id: r["count"] for r in first.groupBy("user_id").count().collect()}
    assert 0 not in n and n[3] == 5000
    assert abs(n[1] - 1500) < 150 and abs(n[2] - 4500) < 100
    ids = [{r.review_id for r in x.collect()} for x in (first, again, other)]
    assert ids[0] == ids[1] != ids[2]


def reply(number, sku, model, themes=(), stars=0, **values):
    text = json.dumps({"global_analysis": "Fine", "positive_summary": "", "negative_summary": "", "key_themes": list(themes),
                       "sentiment_distribution": {"très_positif": stars}, "improvement_suggestions": "", "standout_features": []})
    return {"request_id": number, "run_id": "r", "sku": sku, "model": model, "reply_text": text, "prompt_tokens": 1_000_000,
            "completion_tokens": 0, "requested_at": D(2024, 1, 1, 0, number)} | values


def test_backfill_sees_only_what_had_arrived(spark, tmp_path):
    assert run_jobs.month_ends(dt.date(2023, 11, 3), dt.date(2024, 2, 1)) == [
        dt.date(2023, 11, 30), dt.date(2023, 12, 31), dt.date(2024, 1, 31), dt.date(2024, 2, 29)]
    first, second = D(2022, 2, 28, 23, 59), D(2022, 3, 1)
    rows = [review(n, day=dt.date(2022, 2, 1), at=first, comment="parfum agréable") for n in range(20)]
    rows += [review(n, rating=1, day=dt.date(2022, 2, 1), at=second, comment="flacon cassé") for n in range(20)]
    folder = write_tables(spark, tmp_path / "t", reviews=rows, product_list=[{"line_no": 1, "line": "A"}, {"line_no": 2, "line": "B"}])
    got = run_jobs.backfill_monthly_summaries(spark, folder, last=dt.date(2022, 3, 31)).orderBy("summary_date").collect()
    assert [(r.sku, r.summary_date, r.avg_rating, r.created_at) for r in got] == [
        ("A", dt.date(2022, 2, 28), 5.0, D(2022, 3, 1)), ("A", dt.date(2022, 3, 31), 1.0, D(2022, 4, 1))]
    assert "parfum" in got[0].key_themes and "flacon" in got[1].key_themes
