"""Audits of summaries when one product holds nearly all reviews. All reviews are made up."""

import re

from feedback_digest.operators import audits


def test_reviews_of_a_product_are_counted_in_parts(spark, capsys):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        versions = spark.range(1000).selectExpr(
            "id AS review_id", "if(id < 0, 'B', 'A') AS sku", "id % 2 + 4 AS rating", "'good' AS comment", "DATE'2024-01-01' AS review_date",
            "timestamp_seconds(1704100000 + id) AS ingested_at", "CAST(NULL AS TIMESTAMP) AS valid_to")
        sample = audits.samples_as_of(versions, spark.sql("SELECT 'A' AS sku, TIMESTAMP'2024-01-03' AS moment"))
        assert [(r.reviews, r.avg_rating) for r in sample.collect()] == [(250, 4.5)]
        sample.explain("formatted")
    finally:
        spark.conf.set(threshold, before)
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)",
                          capsys.readouterr().out)
    by = [keys for columns, keys in shuffled if "valid_to" in columns or "ingested_at" in columns]
    assert by and all("part#" in keys for keys in by)
