"""Streaming jobs stopped and resumed from their checkpoints give what plain queries over the whole
feed give."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from feedback_digest.plans import digest_jobs
from feedback_digest.streaming import feed
from oracle import normalised, spark_rows

FIRST_ARRIVALS = """WITH firsts AS (
    SELECT * FROM reviews QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY ingested_at, rating NULLS FIRST, comment NULLS FIRST, sku NULLS FIRST,
                                        user_id NULLS FIRST, review_date NULLS FIRST) = 1)
"""
LATE = "date_diff('day', review_date, (ingested_at AT TIME ZONE 'UTC')::DATE) >= 3"

EXPECTED = {
    feed.dedupe_reviews: "SELECT review_id, sku, user_id, rating, comment, review_date, ingested_at FROM firsts",
    feed.daily_counts: """SELECT review_date, count(*), count(DISTINCT sku), count(*) FILTER (rating IN (1, 2))
        FROM firsts WHERE review_date IS NOT NULL GROUP BY review_date""",
    feed.hourly_ingest: f"""SELECT date_trunc('hour', r.ingested_at), count(*), coalesce(any_value(f.n), 0), count(*) FILTER ({LATE})
        FROM reviews r LEFT JOIN (SELECT date_trunc('hour', ingested_at) AS h, count(*) AS n FROM firsts GROUP BY h) f
          ON f.h = date_trunc('hour', r.ingested_at) GROUP BY date_trunc('hour', r.ingested_at)""",
    feed.low_rating_alerts: """SELECT sku, review_date, count(*), list_sort(list(ingested_at))[3] FROM firsts
        WHERE rating IN (1, 2) AND sku IS NOT NULL AND review_date IS NOT NULL GROUP BY sku, review_date HAVING count(*) >= 3""",
    feed.reviewer_sessions: """, steps AS (
        SELECT *, coalesce(ingested_at - lag(ingested_at) OVER w > INTERVAL 30 MINUTE, true)::INT AS new
        FROM firsts WHERE user_id IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY ingested_at, review_id)),
      numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ingested_at, review_id) AS session FROM steps)
      SELECT user_id, min(ingested_at), max(ingested_at), count(*), count(DISTINCT sku) FROM numbered GROUP BY user_id, session""",
}


def deliver(table, folder, first, last, parts):
    """Write rows ``first`` to ``last`` of the arrival-ordered feed as files, the earliest rows first."""
    os.makedirs(folder, exist_ok=True)
    start, step = len(os.listdir(folder)), -(-(last - first) // parts)
    for k in range(parts):
        path = os.path.join(folder, f"part-{start + k:03d}.parquet")
        pq.write_table(table.slice(first + k * step, min(step, last - first - k * step)), path)
        os.utime(path, (1_700_000_000 + start + k,) * 2)


def arrivals(folder):
    return pq.read_table(f"{folder}/reviews.parquet").sort_by([("ingested_at", "ascending"), ("review_id", "ascending")])


def resumed(spark, job, table, root, name="reviews"):
    """Run a job over half of the feed in batches of one file, over the rest, and once more."""
    files, work, half = f"{root}/{name}.parquet", f"{root}/work", table.num_rows // 2
    deliver(table, files, 0, half, 2)
    job(spark, root, work, files_per_batch=1).collect()
    deliver(table, files, half, table.num_rows, 2)
    rows = normalised(spark_rows(job(spark, root, work, files_per_batch=1)))
    assert normalised(spark_rows(job(spark, root, work, files_per_batch=1))) == rows
    return rows


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_resumed_stream_equals_a_query_over_all_rows(spark, sf0001, sf001, tmp_path, job):
    reviews = arrivals(sf001 if job is feed.low_rating_alerts else sf0001)  # the smaller feed calls for no alert
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("reviews", reviews)
    want = con.execute(FIRST_ARRIVALS + EXPECTED[job]).fetchall()
    assert want and resumed(spark, job, reviews, str(tmp_path)) == normalised(want)


def test_resumed_digests_equal_digests_of_all_rows(spark, sf0001, tmp_path):
    assert resumed(spark, feed.digest_refresh, arrivals(sf0001), str(tmp_path)) \
        == normalised(spark_rows(digest_jobs.digests_for(spark, sf0001)))
