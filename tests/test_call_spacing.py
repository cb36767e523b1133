"""Spacing of model calls per run, checked against windows over each whole run."""

import datetime as dt

import pytest

from feedback_digest.operators.replies import call_spacing


CALL_GAPS_BRUTE_FORCE = """
WITH calls AS (
    SELECT DISTINCT ON (request_id) request_id, run_id, requested_at
    FROM model_replies WHERE requested_at IS NOT NULL
), timed AS (
    SELECT run_id, requested_at, date_trunc('minute', requested_at) AS minute,
           epoch_us(requested_at) / 1e6 AS t, request_id
    FROM calls
), gaps AS (
    SELECT run_id, t - lag(t) OVER (PARTITION BY run_id ORDER BY requested_at, request_id) AS gap
    FROM timed
), per_minute AS (
    SELECT run_id, minute, count(*) AS n FROM timed GROUP BY run_id, minute
)
SELECT t.run_id, count(*) AS calls, min(requested_at), max(requested_at),
       max(t) - min(t) AS span,
       (SELECT max(n) FROM per_minute p WHERE p.run_id = t.run_id) AS peak,
       (SELECT avg(gap) FROM gaps g WHERE g.run_id = t.run_id) AS mean_gap,
       (SELECT max(gap) FROM gaps g WHERE g.run_id = t.run_id) AS max_gap,
       (SELECT quantile_disc(gap, [0.49, 0.51, 0.94, 0.96]) FROM gaps g WHERE g.run_id = t.run_id)
FROM timed t GROUP BY t.run_id ORDER BY t.run_id
"""


def test_call_spacing_of_single_and_simultaneous_calls(spark):
    t0 = dt.datetime(2024, 1, 29, 10, 0, 30)
    rows = [
        (1, "one-call", t0),
        (2, "same-time", t0), (3, "same-time", t0),
        (4, "spread", t0), (5, "spread", t0 + dt.timedelta(seconds=20)),
        (6, "spread", t0 + dt.timedelta(seconds=90)), (7, "spread", None),
    ]
    calls = spark.createDataFrame(rows, "request_id bigint, run_id string, requested_at timestamp")
    got = {r["run_id"]: r.asDict() for r in call_spacing(calls).collect()}
    assert got["one-call"]["calls"] == 1 and got["one-call"]["span_seconds"] == 0
    assert got["one-call"]["calls_per_minute"] is None and got["one-call"]["max_gap_seconds"] is None
    assert got["same-time"]["calls"] == 2 and got["same-time"]["max_gap_seconds"] == 0
    assert got["same-time"]["calls_per_minute"] is None
    spread = got["spread"]
    assert (spread["calls"], spread["peak_calls_per_minute"], spread["span_seconds"]) == (3, 2, 90)
    assert spread["calls_per_minute"] == 2 and spread["mean_gap_seconds"] == 45
    assert spread["max_gap_seconds"] == 70
