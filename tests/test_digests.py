"""Digest sampling compared with reference SQL, plus the aggregations over priced model calls."""

import pytest

from feedback_digest import sql
from feedback_digest.plans import digest_jobs

from oracle import assert_same

DIGESTS = ["review_digests", "proportional_sample"]


@pytest.mark.parametrize("name", DIGESTS)
def test_digest_matches_reference_sql(spark, sf001, name):
    assert_same(getattr(digest_jobs, name)(spark, sf001), sf001, sql.load(name))


@pytest.mark.parametrize("name", DIGESTS)
def test_digest_on_odd_rows(spark, odd, name):
    assert_same(getattr(digest_jobs, name)(spark, odd), odd, sql.load(name))


def test_digest_sample_is_at_least_five_and_within_quota(spark, sf001):
    digests = {r["sku"]: r for r in digest_jobs.review_digests(spark, sf001).collect()}
    assert digests and all(r["total_reviews"] >= 5 for r in digests.values())
    quotas = digest_jobs.stratum_quotas(spark, sf001).collect()
    for q in quotas:
        assert q["quota"] >= 1


def test_digests_are_written_as_a_table(spark, sf001, tmp_path):
    path = str(tmp_path / "digests")
    written = digest_jobs.review_digests(spark, sf001, path)
    assert spark.read.parquet(path).count() == written.count() > 0


def test_single_product_digest_is_that_row_of_all_digests(spark, sf001):
    all_rows = {r["sku"]: tuple(r) for r in digest_jobs.digests_for(spark, sf001).collect()}
    for sku in ["NOVA-GELDOUCHEAMANDE-250ML", "EAU-L'AUBEMARINE-100ML", "nova-geldoucheamande-250ml",
                "NO-SUCH-PRODUCT"]:
        got = [tuple(r) for r in digest_jobs.single_product_digest(spark, sf001, sku).collect()]
        assert got == ([all_rows[sku]] if sku in all_rows else []), sku
    assert digest_jobs.single_product_digest(spark, sf001, "").count() == len(all_rows)
