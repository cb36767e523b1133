"""Replies of every kind, and whole runs with a made-up model: calls, failures, audits, resumption."""

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from feedback_digest.operators import inference, replies
from feedback_digest.plans import run_jobs
from tables_by_hand import review, write_tables

ANALYSIS = {"global_analysis": "Good", "positive_summary": "Soft", "negative_summary": "Dear", "key_themes": ["prix"],
            "sentiment_distribution": {"positif": 3}, "improvement_suggestions": "None", "standout_features": []}
FULL = json.dumps(ANALYSIS)
DAY = dt.datetime(2024, 1, 30, 9)
UTC = dt.timezone.utc


@pytest.mark.parametrize("text, error, status", [
    (FULL, None, "ok"), (f"  {FULL}\n", None, "ok"), (FULL, "timeout", "call_error"), (None, None, "call_error"),
    ("", None, "parse_error"), (FULL + " Hope this helps", None, "parse_error"), (FULL.replace('"', "'"), None, "parse_error"),
    (FULL[:40], None, "parse_error"), ("{}", None, "empty_analysis"), ("[]", None, "empty_analysis"),
    ("null", None, "empty_analysis"), ("[1]", None, "invalid_analysis"), ('{"global_analysis": 1}', None, "invalid_analysis"),
    (FULL.replace('["prix"]', '"prix"'), None, "invalid_analysis"), (FULL.replace("3}", "NaN}"), None, "ok"),
    (FULL.replace("Good", "\\ud83d"), None, "ok"), (FULL.replace("prix", "\\udc00"), None, "ok"),
    (FULL.replace("positif", "\\ud83d"), None, "ok"), ('{"global_analysis": "old", ' + FULL[1:], None, "ok"),
])
def test_every_reply_gets_its_status(spark, text, error, status):
    row = replies.parse_replies(spark.createDataFrame([(text, error)], "reply_text string, error string")).first()
    assert row.status == status
    assert (row.key_themes is not None) == (status == "ok")


def test_failed_call_keeps_its_whole_message(spark):
    message = "x" * 2000

    def factory():
        def backend(messages, **settings):
            raise ValueError(message)
        return backend

    requests = spark.createDataFrame([("A", [{"role": "user", "content": "hi"}])],
                                     "sku string, messages array<struct<role:string,content:string>>")
    assert inference.run_inference(requests, factory, "m").first().error == f"ValueError: {message}"


MESSAGES = "sku string, messages array<struct<role:string,content:string>>"


def test_calls_interrupted_halfway_are_not_paid_for_again(spark, tmp_path):
    """The made-up model kills its worker at the 13th call; the job is then started again."""
    calls, log = tmp_path / "calls", str(tmp_path / "log")
    calls.mkdir()

    def factory(deadly):
        def backend(messages, **settings):
            if deadly and len(os.listdir(calls)) >= 12:
                os._exit(1)
            (calls / f"{messages[0]['content']}-{os.urandom(4).hex()}").touch()
            if messages[0]["content"] == "3":
                raise TimeoutError("made-up")
            return f"re {messages[0]['content']}", 7, None
        return backend

    requests = spark.createDataFrame([(f"p{k}", [{"role": "user", "content": str(k)}]) for k in range(40)], MESSAGES)
    with pytest.raises(Exception):
        inference.run_inference(requests, lambda: factory(True), "m", concurrency=2, per_task=2, call_log=log).collect()
    got = inference.run_inference(requests, lambda: factory(False), "m", concurrency=2, per_task=2, call_log=log).collect()
    assert {r.sku: r.reply_text for r in got} == {f"p{k}": None if k == 3 else f"re {k}" for k in range(40)}
    assert [r.error for r in got if r.error] == ["TimeoutError: made-up"]
    assert all((r.prompt_tokens, r.completion_tokens) == ((None, None) if r.error else (7, None)) for r in got)
    assert 40 <= len(os.listdir(calls)) <= 42


def test_calls_keep_to_their_limits(spark, tmp_path):
    def factory():
        def backend(messages, **settings):
            start = time.time()
            time.sleep(0.3)
            (tmp_path / f"{start} {time.time()}").touch()
            return "{}", 1, 1
        return backend

    requests = spark.createDataFrame([(str(k), [{"role": "user", "content": "hi"}]) for k in range(24)], MESSAGES)
    inference.run_inference(requests, factory, "m", concurrency=6, per_task=3, per_minute=600).collect()
    spans = sorted(tuple(map(float, name.split())) for name in os.listdir(tmp_path))
    open_at_once = [sum(a <= start < b for a, b in spans) for start, _ in spans]
    assert len(spans) == 24 and 1 < max(open_at_once) <= 6
    # Two tasks with half of the rate each: 0.2 seconds between the calls of one task.
    assert spans[-1][0] - spans[0][0] > 0.19 * (24 / 2 - 1)


@pytest.fixture()
def folder(spark, tmp_path):
    """Three listed products with reviews, one without; the stopped run had answered A."""
    rows = [review(100 * k + n, sku, 1 + n % 5, f"avis {n}", dt.date(2024, 1, 1 + n), DAY)
            for k, sku in enumerate("ABC") for n in range(12)]
    listed = [{"line_no": n, "line": line} for n, line in enumerate(["# list", "A", " B ", "C", "D"])]
    call = {"request_id": 1, "run_id": "run-2024-01-31", "sku": "A", "requested_at": DAY, "model": "paid",
            "reply_text": FULL, "prompt_tokens": 1_000_000, "completion_tokens": 0}
    return write_tables(spark, tmp_path / "tables", reviews=rows, product_list=listed, model_replies=[call])


def counting_source(log, fail=()):
    """A made-up model that notes each product it is called for."""
    def factory():
        def backend(messages, **settings):
            with open(os.path.join(log, os.urandom(8).hex()), "w") as file:
                file.write(messages[-1]["content"])
            return FULL, 10, 10
        return backend

    return run_jobs.backend_source(factory, "live")


def test_daily_run_calls_a_live_model_once_per_product(spark, folder, tmp_path):
    (tmp_path / "calls").mkdir()
    result = run_jobs.daily_run(spark, folder, reply_source=counting_source(str(tmp_path / "calls")))
    assert sorted(r.sku for r in result.summaries.collect()) == ["A", "B", "C"]
    assert len(os.listdir(tmp_path / "calls")) == 3 and result.audit_written
    assert {r.sku: r.status for r in result.outcomes.collect()} == dict.fromkeys("ABC", "saved") | {"D": "no_reviews"}


@pytest.mark.parametrize("job", [run_jobs.daily_summary_run, run_jobs.extractive_summary_run, run_jobs.append_summaries,
                                 run_jobs.upsert_summaries, run_jobs.write_run_audit, run_jobs.finish_stopped_run])
def test_empty_product_list_gives_no_rows(spark, tmp_path, job):
    folder = write_tables(spark, tmp_path / "tables", reviews=[review(n, comment="avis", at=DAY) for n in range(9)],
                          product_list=[{"line_no": 1, "line": "# nothing"}])
    assert job(spark, folder).collect() == []


def test_day_on_which_every_call_fails(spark, folder):
    def factory():
        def backend(messages, **settings):
            raise TimeoutError("made-up")
        return backend

    result = run_jobs.daily_run(spark, folder, reply_source=run_jobs.backend_source(factory, "m"))
    assert result.summaries.count() == 0 and result.audit_written
    assert result.outcomes.filter(F.col("status") == "call_error").count() == 3
