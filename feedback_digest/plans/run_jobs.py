"""The daily summarising run and the jobs around it: requests, replays, outcomes and merges.

A run reads the product list and the review feed, samples and digests the listed products, sends
one request per digest to a reply source, validates and prices the replies, appends the summaries,
reads back what was written and records one outcome per listed product. Reply sources are either
a live backend (:func:`feedback_digest.operators.inference.run_inference`) or the recorded calls
of an earlier run (:func:`feedback_digest.operators.inference.recorded_replies`).
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedback_digest import session
from feedback_digest.functions.time import utc_timestamp_literal, wall_clock_literal
from feedback_digest.operators import digests, full_sample, inference, replies, requests, reviews, runs, sampling
from feedback_digest.operators import summaries as summary_ops
from feedback_digest.plans.digest_jobs import eligible_reviews
from feedback_digest.settings import DEFAULTS
from feedback_digest.sources import product_list, review_store, tables

UTC = dt.timezone.utc
RUN_0130 = "run-2024-01-30"
RUN_0131 = "run-2024-01-31"
RUN_TIME_0130 = dt.datetime(2024, 1, 30, 12, 0, 0, tzinfo=UTC)
RUN_TIME_0131 = dt.datetime(2024, 1, 31, 12, 0, 0, tzinfo=UTC)

# A reply source: requests (sku, messages, ...) in, replies (sku, model, reply_text,
# prompt_tokens, completion_tokens, error) out.
ReplySource = Callable[[DataFrame], DataFrame]


def listed(spark: SparkSession, folder: str) -> DataFrame:
    lines = product_list.read_product_lines(spark, tables.table_path(folder, "product_list"))
    return product_list.listed_products(lines)


def listed_sample(spark: SparkSession, folder: str, products: DataFrame) -> DataFrame:
    """The proportional sample of the listed products only (the list is applied before sampling)."""
    eligible = eligible_reviews(spark, folder).join(products, "sku", "left_semi")
    return sampling.proportional_sample(eligible)


def run_digests(sample: DataFrame) -> DataFrame:
    """Digests holding only the leading comments that reach the request budget."""
    return digests.budget_digests(sample)


def model_requests(digest_rows: DataFrame) -> DataFrame:
    return requests.build_requests(requests.fit_text_budget(digest_rows))


def recorded_source(spark: SparkSession, folder: str, run_id: str) -> ReplySource:
    calls = replies.distinct_calls(tables.read_model_replies(spark, folder))
    return lambda reqs: inference.recorded_replies(reqs, calls, run_id)


def backend_source(backend_factory, model: str, **limits) -> ReplySource:
    """A live model; ``limits`` and the call log as in :func:`feedback_digest.operators.inference.run_inference`."""
    return lambda reqs: inference.run_inference(reqs, backend_factory, model, **limits)


@dataclass
class RunResult:
    summaries: DataFrame   # rows appended by the run
    rejected: DataFrame    # rows the table refused
    outcomes: DataFrame    # one status per listed product
    totals: DataFrame      # one row: requested, succeeded, total_cost
    audit_written: bool


def summarize_products(spark: SparkSession, reviews_folder: str, products: DataFrame,
                       reply_source: ReplySource, run_time: dt.datetime, run_id: str,
                       summaries_path: str, audit_path: str, work_dir: str) -> RunResult:
    """The whole run. Replies are stored under ``work_dir`` before anything reads them, so each
    request is sent once. The audit record is written even when a step fails, and then tells what
    was paid for and stored until that moment."""
    sizes = priced = None
    day = runs.run_date(run_time)
    try:
        # Written once: the digests and the per-product sizes are separate actions, and each
        # would otherwise rescan and reshuffle the whole feed.
        sample = _materialise(spark, listed_sample(spark, reviews_folder, products),
                              os.path.join(work_dir, "sample"))
        sizes = sample.groupBy("sku").agg(F.count(F.lit(1)).alias("sample_size"))
        digest_rows = run_digests(sample)
        reqs = model_requests(digest_rows)
        stored = inference.store_replies(reply_source(reqs).select(*inference.REPLIES.fieldNames()),
                                         os.path.join(work_dir, "replies"))
        priced = replies.with_token_cost(replies.parse_replies(stored))
        rows = runs.summary_rows(digest_rows, priced, run_time)
        rejected = _materialise(spark, runs.append_summaries(rows, summaries_path),
                                os.path.join(work_dir, "rejected"))
        table = runs.read_summaries(spark, summaries_path)
        written = runs.verify_written(table, products, day)
        outcomes = runs.product_outcomes(products, sizes, priced, written)
        outcomes = _materialise(spark, outcomes, os.path.join(work_dir, "outcomes"))
        appended = table.join(rows.select("sku", "summary_date", "created_at"),
                              ["sku", "summary_date", "created_at"], "left_semi")
    except Exception:
        runs.write_run_audit(_outcomes_of_failed_run(spark, products, sizes, priced, summaries_path, day),
                             audit_path, run_id)
        raise
    audit_written = runs.write_run_audit(outcomes, audit_path, run_id)
    return RunResult(appended, rejected, outcomes, runs.run_totals(outcomes), audit_written)


def _outcomes_of_failed_run(spark: SparkSession, products: DataFrame, sizes: DataFrame | None,
                            priced: DataFrame | None, summaries_path: str, day: dt.date) -> DataFrame:
    """Outcomes from the replies and summaries stored before the failure; ``run_failed`` for every
    product if no reply was."""
    if priced is None:
        return products.select("sku", F.lit("run_failed").alias("status"),
                               F.lit(None).cast("long").alias("total_reviews"),
                               F.lit(None).cast("double").alias("cost"))
    try:
        written = runs.verify_written(runs.read_summaries(spark, summaries_path), products, day)
    except AnalysisException:  # the run never got to write its first summary
        written = products.select("sku", F.lit(0).cast("long").alias("row_count"))
    return runs.product_outcomes(products, sizes, priced, written)


def _materialise(spark: SparkSession, df: DataFrame, path: str, folders: tuple[str, ...] = ()) -> DataFrame:
    with session.shuffles_removed(spark):
        df.write.mode("errorifexists").partitionBy(*folders).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _history_copy(spark: SparkSession, folder: str, path: str) -> None:
    (tables.read_summary_history(spark, folder).write.mode("errorifexists")
     .partitionBy("summary_date").parquet(path))


def daily_run(spark: SparkSession, folder: str, run_time: dt.datetime = RUN_TIME_0131,
              reply_source: ReplySource | None = None, seed_history: bool = False) -> RunResult:
    """The daily run over the tables in ``folder``, writing into a fresh work folder (seeded with the
    stored summaries when ``seed_history``). ``reply_source`` is a live model (see
    :func:`backend_source`); without one, the replies recorded on 2024-01-30 are replayed."""
    work = session.new_work_dir(spark, "daily-run")
    summaries_path = os.path.join(work, "summaries")
    if seed_history:
        _history_copy(spark, folder, summaries_path)
    run_id = "run-" + runs.run_date(run_time).isoformat()
    return summarize_products(
        spark, folder, listed(spark, folder), reply_source or recorded_source(spark, folder, RUN_0130),
        run_time, run_id, summaries_path, os.path.join(work, "audit"), work,
    )


def daily_summary_run(spark: SparkSession, folder: str) -> DataFrame:
    """Summary rows appended by the run of 2024-01-31 (replies replayed from the 2024-01-30 run)."""
    return daily_run(spark, folder).summaries


def append_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries table after the run of 2024-01-31 appended to the stored rows."""
    work = session.new_work_dir(spark, "append")
    path = os.path.join(work, "summaries")
    _history_copy(spark, folder, path)
    new_rows = daily_summary_run(spark, folder)
    # Rows that the table refuses stay beside it with their reason.
    _materialise(spark, runs.append_summaries(new_rows, path), os.path.join(work, "rejected"))
    return runs.read_summaries(spark, path)


def upsert_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """The summaries table after merging the run of 2024-01-31: one row per (sku, date)."""
    work = session.new_work_dir(spark, "upsert")
    path = os.path.join(work, "summaries")
    _history_copy(spark, folder, path)
    new_rows = _materialise(spark, daily_summary_run(spark, folder), os.path.join(work, "new"))
    runs.merge_summaries(spark, path, new_rows, os.path.join(work, "staging"))
    return summary_ops.stored_rows(runs.read_summaries(spark, path)).drop("copies")


def fit_text_budget(spark: SparkSession, folder: str) -> DataFrame:
    sample = sampling.proportional_sample(eligible_reviews(spark, folder))
    return requests.fit_text_budget(run_digests(sample)).select(
        "sku", "prompt_comments", "original_length"
    )


def build_model_requests(spark: SparkSession, folder: str) -> DataFrame:
    sample = sampling.proportional_sample(eligible_reviews(spark, folder))
    return model_requests(run_digests(sample)).select("sku", "messages", "mostly_positive")


def whole_sample_requests(spark: SparkSession, folder: str) -> DataFrame:
    sample = sampling.proportional_sample(eligible_reviews(spark, folder))
    parts = full_sample.text_parts(sample, session.new_work_dir(spark, "full-sample"))
    asked = parts.withColumns({"prompt_comments": F.col("text"), "total_reviews": F.col("comments")})
    return requests.build_requests(asked)


def full_sample_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that together carry every sampled comment of a product, one row per part."""
    return whole_sample_requests(spark, folder).select("sku", "part", "parts", "comments", "text", "messages")


def full_sample_analyses(spark: SparkSession, folder: str, backend_factory, model: str) -> DataFrame:
    """One analysis per product from a model that read its whole sample, part by part."""
    answers = inference.run_inference(whole_sample_requests(spark, folder), backend_factory, model)
    stored = inference.store_replies(answers, os.path.join(session.new_work_dir(spark, "full-sample-replies"), "replies"))
    return full_sample.merged_analyses(replies.parse_replies(stored))


def batch_inference(spark: SparkSession, folder: str, backend_factory, model: str) -> DataFrame:
    """Every digest's request sent once to the backend; replies are stored before being returned."""
    sample = sampling.proportional_sample(eligible_reviews(spark, folder))
    reqs = model_requests(run_digests(sample))
    work = session.new_work_dir(spark, "inference")
    stored = inference.store_replies(inference.run_inference(reqs, backend_factory, model),
                                     os.path.join(work, "replies"))
    return stored.select("sku", "reply_text", "prompt_tokens", "completion_tokens", "error")


def _last_priced(spark: SparkSession, folder: str, run_id: str) -> DataFrame:
    from feedback_digest.plans.reply_jobs import priced_calls

    calls = priced_calls(tables.read_model_replies(spark, folder))
    return replies.last_attempts(calls.filter(F.col("run_id") == F.lit(run_id)))


def summary_rows(spark: SparkSession, folder: str, run_id: str = RUN_0130,
                 run_time: dt.datetime = RUN_TIME_0130) -> DataFrame:
    sample = sampling.proportional_sample(eligible_reviews(spark, folder))
    return runs.summary_rows(digests.budget_digests(sample), _last_priced(spark, folder, run_id),
                             run_time)


def product_outcomes(spark: SparkSession, folder: str, run_id: str = RUN_0130,
                     run_time: dt.datetime = RUN_TIME_0130) -> DataFrame:
    products = listed(spark, folder)
    sample = listed_sample(spark, folder, products)
    sizes = sample.groupBy("sku").agg(F.count(F.lit(1)).alias("sample_size"))
    written = runs.verify_written(tables.read_summary_history(spark, folder), products,
                                  runs.run_date(run_time))
    return runs.product_outcomes(products, sizes, _last_priced(spark, folder, run_id), written)


def run_totals(spark: SparkSession, folder: str) -> DataFrame:
    return runs.run_totals(product_outcomes(spark, folder))


def write_run_audit(spark: SparkSession, folder: str, run_id: str = RUN_0130) -> DataFrame:
    """The audit record of the 2024-01-30 run as stored."""
    path = os.path.join(session.new_work_dir(spark, "audit"), "audit")
    runs.write_run_audit(product_outcomes(spark, folder), path, run_id)
    return runs.read_run_audit(spark, path)


def verify_written(spark: SparkSession, folder: str, as_of: dt.date = dt.date(2024, 1, 31)) -> DataFrame:
    return runs.verify_written(tables.read_summary_history(spark, folder), listed(spark, folder),
                               as_of)


def resume_plan(spark: SparkSession, folder: str, summaries: DataFrame, run_id: str,
                day: dt.date) -> DataFrame:
    """Listed products with a digest but no summary for ``day``; where the stopped run already
    got a valid reply, the request id to reuse instead of calling again."""
    products = listed(spark, folder)
    sample = listed_sample(spark, folder, products)
    with_digest = sample.groupBy("sku").agg(F.count(F.lit(1)).alias("n")) \
        .filter(F.col("n") >= DEFAULTS.minimum_sample).select("sku")
    done = summaries.filter(F.col("summary_date") == F.lit(day)).select("sku")
    todo = with_digest.join(done, "sku", "left_anti")
    from feedback_digest.plans.reply_jobs import priced_calls

    calls = priced_calls(tables.read_model_replies(spark, folder))
    ok = calls.filter((F.col("run_id") == F.lit(run_id)) & (F.col("status") == "ok"))
    reuse = replies.last_attempts(ok).select("sku", F.col("request_id").alias("reuse_request_id"))
    return todo.join(reuse, "sku", "left").select(
        "sku", "reuse_request_id", F.col("reuse_request_id").isNull().alias("needs_call")
    )


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    history = tables.read_summary_history(spark, folder)
    return resume_plan(spark, folder, history, RUN_0131, dt.date(2024, 1, 31))


def resumed_source(plan: DataFrame, calls: DataFrame, source: ReplySource) -> ReplySource:
    """Replies of a resumed run: those already paid for as they were stored, the others from
    ``source``, which gets the requests of products that need a call and no others."""
    def replies_for(reqs: DataFrame) -> DataFrame:
        columns = inference.REPLIES.fieldNames()
        reused = plan.filter("NOT needs_call").select(F.col("reuse_request_id").alias("request_id")) \
            .join(calls, "request_id").select(*columns)
        asked = reqs.join(plan.filter("needs_call").select("sku"), "sku", "left_semi")
        return reused.unionByName(source(asked).select(*columns))

    return replies_for


def finish_run(spark: SparkSession, folder: str, summaries_path: str, source: ReplySource,
               run_id: str, run_time: dt.datetime) -> RunResult:
    """Summarise the listed products that a stopped run left without a summary in the table at
    ``summaries_path``. Finishing again finds them there and appends nothing twice."""
    work = session.new_work_dir(spark, "finish-run")
    table = runs.read_summaries(spark, summaries_path)
    plan = _materialise(spark, resume_plan(spark, folder, table, run_id, runs.run_date(run_time)),
                        os.path.join(work, "plan"))
    calls = replies.distinct_calls(tables.read_model_replies(spark, folder))
    return summarize_products(spark, folder, plan.select("sku"), resumed_source(plan, calls, source), run_time,
                              f"{run_id}-finished", summaries_path, os.path.join(work, "audit"), work)


def finish_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """Summaries appended when the stopped run of 2024-01-31 is finished that evening. Products that
    still need a call are answered from the run of the day before."""
    path = os.path.join(session.new_work_dir(spark, "finished"), "summaries")
    _history_copy(spark, folder, path)
    return finish_run(spark, folder, path, recorded_source(spark, folder, RUN_0130), RUN_0131,
                      dt.datetime(2024, 1, 31, 18, tzinfo=UTC)).summaries


EXTRACTIVE_MODEL = "extractive"


def extractive_analysis(spark: SparkSession, sample: DataFrame, stop_terms: DataFrame, work_dir: str,
                        keys: tuple[str, ...] = ("sku",)) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Digests of a sample, its sizes, and every analysis field from text statistics in place of a reply.

    Term statistics are taken over the whole catalogue's digests: a term's rarity is judged against
    every product, listed or not. ``sample`` should be stored as a table, and the fields are written under
    ``work_dir`` once; what follows are separate actions that would otherwise each recompute them from the
    feed."""
    from feedback_digest.operators import extractive

    sizes = sample.groupBy(*keys).agg(F.count(F.lit(1)).alias("sample_size"))
    supported = sizes.filter(F.col("sample_size") >= DEFAULTS.minimum_sample).select(*keys)
    digest_rows = digests.digests_from_sample(sample, keys=keys)
    fields = extractive.analysis_fields(digest_rows, sample.join(supported, [*keys], "left_semi"),
                                        stop_terms, keys=keys)
    fields = _materialise(spark, fields, os.path.join(work_dir, "fields"))
    return digest_rows, sizes, fields.withColumns(
        {"status": F.lit("ok"), "model": F.lit(EXTRACTIVE_MODEL), "cost": F.lit(0.0)})


def extractive_run(spark: SparkSession, folder: str, products: DataFrame, run_time: dt.datetime,
                   run_id: str, summaries_path: str, audit_path: str, work_dir: str) -> RunResult:
    """The run without a model."""
    sample = _materialise(spark, sampling.proportional_sample(eligible_reviews(spark, folder)),
                          os.path.join(work_dir, "sample"))
    digest_rows, sizes, priced = extractive_analysis(spark, sample, tables.read_stop_terms(spark, folder), work_dir)
    rows = _materialise(spark, runs.summary_rows(digest_rows.join(products, "sku", "left_semi"), priced, run_time),
                        os.path.join(work_dir, "rows"))
    rejected = runs.append_summaries(rows, summaries_path)
    table = runs.read_summaries(spark, summaries_path)
    day = runs.run_date(run_time)
    written = runs.verify_written(table, products, day)
    outcomes = runs.product_outcomes(products, sizes.join(products, "sku", "left_semi"),
                                     priced.select("sku", "status", "cost"), written)
    audit_ok = runs.write_run_audit(outcomes, audit_path, run_id)
    appended = table.join(rows.select("sku", "summary_date", "created_at"),
                          ["sku", "summary_date", "created_at"], "left_semi")
    return RunResult(appended, rejected, outcomes, runs.run_totals(outcomes), audit_ok)


def extractive_summary_run(spark: SparkSession, folder: str,
                           run_time: dt.datetime = RUN_TIME_0131) -> DataFrame:
    """Summary rows appended by a model-free run of 2024-01-31 into a fresh work folder."""
    work = session.new_work_dir(spark, "extractive-run")
    run_id = "run-" + runs.run_date(run_time).isoformat()
    result = extractive_run(spark, folder, listed(spark, folder), run_time, run_id,
                            os.path.join(work, "summaries"), os.path.join(work, "audit"), work)
    return result.summaries


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of the months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


#: So many sampled reviews are analysed at once when past months are summarised.
REVIEWS_AT_ONCE = 2_000_000


def month_groups(sizes: dict[int, int], most: int) -> list[list[int]]:
    """Months in order, grouped so that a group has at most ``most`` sampled reviews or is one month."""
    groups, room = [], 0
    for month in sorted(sizes):
        if not groups or sizes[month] > room:
            groups.append([])
            room = most
        groups[-1].append(month)
        room -= sizes[month]
    return groups


def backfill_monthly_summaries(spark: SparkSession, folder: str, first: dt.date = dt.date(2022, 2, 28),
                               last: dt.date = dt.date(2023, 12, 31), at_once: int = REVIEWS_AT_ONCE) -> DataFrame:
    """The summary without a model that each listed product would have had at every month's end.

    A month sees only the reviews that had arrived by then, so versions, quotas and term scores are
    those of the time. Each version of a review counts from its arrival until that of the next one, so
    the samples of all months come out of one pass over the reviews. They are analysed and appended some
    months at a time, ``at_once`` sampled reviews or a single month: a review is in the samples of many
    months, and the terms and sentences of all of them would take many times the room of the feed."""
    work = session.new_work_dir(spark, "backfill")
    days = month_ends(first, last)
    after = [dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), UTC) for day in days]
    known = reviews.commented(review_store.versions(spark, folder)).select(*reviews.REVIEW_COLUMNS, "valid_to")
    samples = sampling.proportional_samples_at(known, [utc_timestamp_literal(at) for at in after])
    samples = _materialise(spark, samples.select("moment", "sku", "review_id", "rating", "comment", "review_date"),
                           os.path.join(work, "samples"), ("moment",))
    sizes = {r.moment: r["count"] for r in samples.groupBy("moment").count().collect()}  # one row for each month
    keys, path = ("moment", "sku"), os.path.join(work, "summaries")
    products, stop_terms = listed(spark, folder), tables.read_stop_terms(spark, folder)
    for months in month_groups(sizes, at_once) or [[]]:
        digest_rows, _, priced = extractive_analysis(
            spark, samples.filter(F.col("moment").isin(months)), stop_terms,
            os.path.join(work, f"months-from-{min(months, default=0)}"), keys)
        rows = runs.dated_summary_rows(
            digest_rows.join(products, "sku", "left_semi"), priced, [*keys],
            F.array(*map(F.lit, days))[F.col("moment")], F.array(*map(wall_clock_literal, after))[F.col("moment")])
        with session.shuffles_removed(spark):
            runs.append_summaries(rows, path)
    return runs.read_summaries(spark, path)


def load_product_list(spark: SparkSession, folder: str, default_sku: str | None = None) -> DataFrame:
    """Kept lines of the product-list file as (line_no, sku), in file order."""
    lines = product_list.read_product_lines(spark, tables.table_path(folder, "product_list"),
                                            default_sku)
    return product_list.parse_product_lines(lines).orderBy("line_no")
