"""Samplers, digests and extractive fields against the same rules written out in plain Python."""

import datetime as dt
import math
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex

from feedback_digest.operators import reviews as review_ops
from feedback_digest.plans import digest_jobs, run_jobs
from feedback_digest.sources import tables
from tables_by_hand import review, write_tables


def newest_first(r):
    return (r.review_date is None, -(r.review_date or dt.date.min).toordinal(), r.review_id)


def current(rows):
    """The last version of each review."""
    def rank(r):
        return (r.ingested_at, *((v is not None, v) for v in (r.rating, r.comment, r.sku, r.user_id, r.review_date)))

    last = {}
    for r in set(rows):
        if r.review_id not in last or rank(r) > rank(last[r.review_id]):
            last[r.review_id] = r
    return list(last.values())


def commented(rows):
    return [r for r in rows if None not in (r.sku, r.rating, r.comment)]


def quota(n):
    return max(1, int((Decimal(n) / 4).quantize(Decimal(1), ROUND_HALF_UP)))


def sample(rows, limit=quota):
    strata = defaultdict(list)
    for r in commented(rows):
        strata[r.sku, r.rating].append(r)
    products = defaultdict(list)
    for (sku, _), members in strata.items():
        products[sku] += sorted(members, key=newest_first)[:limit(len(members))]
    return products


def digests(products):
    out = {}
    for sku, kept in products.items():
        if len(kept) >= 5:
            kept = sorted(kept, key=newest_first)
            days = [r.review_date for r in kept if r.review_date]
            out[sku] = (" | ".join(r.comment for r in kept), round(sum(r.rating for r in kept) / len(kept), 9), len(kept),
                        min(days, default=None), max(days, default=None))
    return out


def digest_rows(df):
    return {r.sku: (r.all_comments, round(r.avg_rating, 9), r.total_reviews, r.period_start, r.period_end) for r in df.collect()}


def folded(text):
    return unicodedata.normalize("NFC", text).lower()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, spark, sf0001, odd):
    """A folder of tables and its current reviews."""
    folder = {"sf0.001": sf0001, "odd": odd}[request.param]
    rows = tables.read_reviews(spark, folder).select(*review_ops.REVIEW_COLUMNS).collect()
    return folder, current(rows)


def test_strata(spark, feed):
    folder, rows = feed
    groups = Counter((r.sku, r.rating) for r in rows if r.sku is not None and r.comment is not None)
    levels = Counter(sku for sku, _ in groups)
    assert {tuple(r) for r in digest_jobs.rating_distribution(spark, folder).collect()} \
        == {(sku, rating, n, levels[sku]) for (sku, rating), n in groups.items()}
    assert {tuple(r) for r in digest_jobs.stratum_quotas(spark, folder).collect()} \
        == {(sku, rating, n, quota(n)) for (sku, rating), n in groups.items() if rating is not None}


def test_samplers(spark, feed):
    folder, rows = feed
    recent = [r for r in rows if r.review_date and dt.date(2023, 11, 3) <= r.review_date <= dt.date(2024, 1, 31)]
    assert digest_rows(digest_jobs.lookback_digests(spark, folder)) == digests(sample(recent))
    assert digest_rows(digest_jobs.capped_sample_digests(spark, folder)) == digests(sample(rows, lambda n: 40))
    sizes = Counter(r.sku for r in commented(rows))
    assert {tuple(r) for r in digest_jobs.below_minimum_products(spark, folder).collect()} \
        == {(sku, len(kept), sizes[sku]) for sku, kept in sample(rows).items() if len(kept) < 5}


def test_text_is_cut_to_the_budget(spark, feed):
    folder, rows = feed
    want = {sku: (text if len(text) <= 2000 else text[:2000] + "...", len(text))
            for sku, (text, *_) in digests(sample(rows)).items()}
    for job in (digest_jobs.fit_text_budget, run_jobs.fit_text_budget):
        assert {r.sku: (r.prompt_comments, r.original_length) for r in job(spark, folder).collect()} == want


def test_backfilled_month_equals_a_run_of_that_day(spark, tmp_path, odd):
    """What arrives later changes nothing: the month is run again over a feed that ended there."""
    day = dt.date(2023, 6, 30)
    known = [r.asDict() for r in tables.read_reviews(spark, odd).filter("ingested_at < '2023-07-01'").collect()]
    folder = write_tables(spark, tmp_path / "t", reviews=known,
                          product_list=[r.asDict() for r in tables.read_product_list(spark, odd).collect()],
                          stop_terms=[r.asDict() for r in tables.read_stop_terms(spark, odd).collect()])
    run = run_jobs.extractive_summary_run(spark, folder, dt.datetime(2023, 7, 1)).drop("summary_date")
    months = run_jobs.backfill_monthly_summaries(spark, odd, dt.date(2023, 4, 30), dt.date(2023, 8, 31))
    month = months.filter(months.summary_date == day).drop("summary_date")
    got, want = ({r.sku: r for r in df.select(sorted(df.columns)).collect()} for df in (month, run))
    assert got == want and got


def test_backfill_without_reviews_or_arrival_times(spark, tmp_path):
    listed = [{"line_no": 1, "line": "A"}]
    for name, rows in (("none", []), ("undated", [review(n) for n in range(30)])):
        folder = write_tables(spark, tmp_path / name, reviews=rows, product_list=listed)
        assert run_jobs.backfill_monthly_summaries(spark, folder).collect() == []


def test_totals_of_a_run(spark, sf0001, odd):
    for folder in (sf0001, odd):
        outcomes = run_jobs.product_outcomes(spark, folder).collect()
        (got,) = run_jobs.run_totals(spark, folder).collect()
        assert got.requested == sum(r.status not in ("no_reviews", "below_minimum") for r in outcomes)
        assert got.succeeded == sum(r.status == "saved" for r in outcomes)
        assert got.total_cost == pytest.approx(sum(r.cost or 0 for r in outcomes))
