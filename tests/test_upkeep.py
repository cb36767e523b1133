"""Upkeep jobs on small tables with results written by hand. All reviews are made up."""

import datetime as dt

from feedback_digest.plans import upkeep_jobs
from tables_by_hand import review, write_tables

D = dt.datetime


def summary(sku, day, **values):
    return {"sku": sku, "summary_date": dt.date(2024, 1, day), "created_at": D(2024, 1, day, 12), "total_reviews_analyzed": 9,
            "avg_rating": 4.0, "global_analysis": "Fine", "model_version": "m", "processing_cost": 0.0} | values


def result(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_freshness_lag(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path / "t",
        reviews=[review(1, at=D(2024, 1, 3)), review(2, at=D(2024, 1, 5)), review(3, "B", at=D(2024, 1, 9)),
                 review(4, "A", comment=None, at=D(2024, 1, 20))],
        summary_history=[summary("A", 4), summary("A", 6), summary("A", 7), summary("B", 8)])
    assert result(upkeep_jobs.summary_freshness_lag(spark, folder)) == [
        ("A", D(2024, 1, 5), D(2024, 1, 6, 12), 36.0), ("B", D(2024, 1, 9), None, None)]


def test_product_codes(spark, tmp_path):
    composed, decomposed, lower = "É-1", "É-1", "é-1 "
    folder = write_tables(
        spark, tmp_path / "t",
        reviews=[review(n, s) for n, s in enumerate([composed, composed, lower, decomposed, "A", "A # x", None])],
        product_list=[{"line_no": 1, "line": "a"}], summary_history=[summary(composed, 4)])
    got = {r[0]: tuple(r[1:]) for r in upkeep_jobs.repair_product_codes(spark, folder).collect()}
    assert got == {composed: (composed, 2, False, True), lower: (composed, 1, False, False),
                   decomposed: (composed, 1, False, False), "A": ("A", 1, False, False), "a": ("A", 0, True, False),
                   "A # x": ("A # x", 1, False, False)}


def test_merged_delivery(spark, tmp_path):
    old, new = D(2024, 1, 30), D(2024, 1, 31, 5)
    folder = write_tables(spark, tmp_path / "t", reviews=[
        review(1, at=old), review(2, at=old), review(3, at=old), review(1, rating=2, comment="text, edited", at=new),
        review(2, at=new), review(4, "B", at=new), review(4, "B", at=new)])
    assert result(upkeep_jobs.merge_daily_reviews(spark, folder)) == [
        (1, "edited", "A", 5, 2, True), (2, "repeated", "A", 5, 5, False), (4, "new", "B", None, 5, False)]


def test_product_pages(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path / "t", reviews=[review(1), review(2, rating=3, comment=None), review(3, rating=9), review(4, "C")],
        product_list=[{"line_no": n, "line": s} for n, s in enumerate("ABC")],
        summary_history=[summary("A", 4, key_themes=["Prix ", None, "prix", "", "éclat"]), summary("A", 5, global_analysis=" N/A ")])
    assert result(upkeep_jobs.publish_product_pages(spark, folder)) == [
        ("A", dt.date(2024, 1, 4), "Fine", None, None, ["prix", "éclat"], None, 2, 4.0, [1, 0, 1, 0, 0]),
        ("C", None, None, None, None, None, None, 1, 5.0, [1, 0, 0, 0, 0])]


def test_grounding(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path / "t",
        reviews=[review(n, comment=c) for n, c in enumerate(["Qualité-PRIX, prix", "prixbas", "100%  pur", "100 pur", None])],
        summary_history=[summary("A", 4, key_themes=["Prix", "prix "], standout_features=["100% pur", "odeur"])])
    assert result(upkeep_jobs.summary_grounding_check(spark, folder)) == [
        ("A", "feature", "100% pur", 4, 1, True), ("A", "feature", "odeur", 4, 0, False), ("A", "theme", "prix", 4, 1, True)]


def test_emerging_complaints(spark, tmp_path):
    late, early = dt.date(2024, 1, 2), dt.date(2024, 1, 1)
    rows = [review(n, rating=1, comment="fuite flacon", day=late) for n in range(3)]
    rows += [review(10 + n, rating=2, comment="flacon", day=early) for n in range(3)]
    rows += [review(20, rating=1, comment="fuite", day=dt.date(2024, 2, 1)), review(21, rating=5, comment="fuite", day=early)]
    folder = write_tables(spark, tmp_path / "t", reviews=rows)
    assert result(upkeep_jobs.emerging_complaints(spark, folder)) == [("A", "fuite", 3, 0, 1.0, 0.0)]
