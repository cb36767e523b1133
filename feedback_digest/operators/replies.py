"""Model replies: strict validation, the seven analysis fields, and the price of each call.

Validation follows the JSON grammar exactly (a reply with trailing prose, single quotes or two
values is not one JSON value) while reading ``NaN`` and ``Infinity`` as numbers and letting a
repeated key keep its last value. No built-in Spark parser has those rules, so the check is a
vectorised pandas UDF around the standard-library decoder; it returns the status and the typed
fields as one struct column, and everything else (deduplication, last attempts, costs) is Spark.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from feedback_digest.schemas import ANALYSIS_FIELDS, REQUIRED_ANALYSIS_KEYS, STRINGS
from feedback_digest.settings import DEFAULTS

STATUSES = ("call_error", "parse_error", "empty_analysis", "invalid_analysis", "ok")
CHARGED = ("ok", "empty_analysis", "invalid_analysis")
TEXT_FIELDS = ("global_analysis", "positive_summary", "negative_summary", "improvement_suggestions")
LIST_FIELDS = ("key_themes", "standout_features")

PARSED = T.StructType(
    [T.StructField("status", T.StringType())]
    + [T.StructField(name, STRINGS if name in LIST_FIELDS else T.StringType())
       for name in ANALYSIS_FIELDS]
)


# Half of a character pair, which a reply may hold as an escape; no text can be stored with it.
LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _storable(value):
    """A text, or a list of texts, with the replacement character for every lone surrogate."""
    if isinstance(value, list):
        return [_storable(x) for x in value]
    return LONE_SURROGATE.sub("\ufffd", value) if isinstance(value, str) else value


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _well_typed(analysis: dict) -> bool:
    for name in TEXT_FIELDS:
        if name in analysis and analysis[name] is not None and not isinstance(analysis[name], str):
            return False
    for name in LIST_FIELDS:
        v = analysis.get(name)
        if not isinstance(v, list) or not all(isinstance(x, str) for x in v):
            return False
    s = analysis.get("sentiment_distribution")
    return isinstance(s, dict) and all(_is_number(x) for x in s.values())


def classify_reply(text, error) -> dict:
    """Status and fields of one reply (the pure-Python core of :func:`parse_replies`)."""
    out = {"status": None, **{name: None for name in ANALYSIS_FIELDS}}
    if isinstance(error, str) or not isinstance(text, str):
        out["status"] = "call_error"
        return out
    body = text.strip()
    try:
        value = json.loads(body) if body else None
    except (ValueError, RecursionError):
        value = None
        body = ""
    if not body:
        out["status"] = "parse_error"
        return out
    if not value:
        out["status"] = "empty_analysis"
        return out
    if not isinstance(value, dict) or any(k not in value for k in REQUIRED_ANALYSIS_KEYS) \
            or not _well_typed(value):
        out["status"] = "invalid_analysis"
        return out
    out["status"] = "ok"
    for name in ANALYSIS_FIELDS:
        out[name] = _storable(value.get(name))
    if "global_analysis" not in value:
        out["global_analysis"] = "N/A"
    out["sentiment_distribution"] = _storable(json.dumps(
        value["sentiment_distribution"], ensure_ascii=False, separators=(",", ":")
    ))
    return out


@pandas_udf(PARSED)
def _parse(text: pd.Series, error: pd.Series) -> pd.DataFrame:
    rows = [classify_reply(t if isinstance(t, str) else None, e if isinstance(e, str) else None)
            for t, e in zip(text, error)]
    return pd.DataFrame(rows, columns=[f.name for f in PARSED.fields])


def parse_replies(replies: DataFrame) -> DataFrame:
    """Replies with ``status`` and the seven analysis fields (NULL unless the status is ok)."""
    parsed = replies.withColumn("_parsed", _parse(F.col("reply_text"), F.col("error")))
    return parsed.select(
        *[c for c in replies.columns],
        *[F.col("_parsed")[f.name].alias(f.name) for f in PARSED.fields],
    )


def token_cost(status: Column, prompt_tokens: Column, completion_tokens: Column,
               input_price: float = DEFAULTS.input_price,
               output_price: float = DEFAULTS.output_price) -> Column:
    """Dollar cost of a call from its token counts; calls that failed or gave no JSON cost 0."""
    priced = (F.coalesce(prompt_tokens, F.lit(0)) * F.lit(input_price)
              + F.coalesce(completion_tokens, F.lit(0)) * F.lit(output_price)) / F.lit(1_000_000.0)
    return F.when(status.isin(*CHARGED), priced).otherwise(F.lit(0.0))


def with_token_cost(parsed: DataFrame, input_price: float = DEFAULTS.input_price,
                    output_price: float = DEFAULTS.output_price) -> DataFrame:
    return parsed.withColumn(
        "cost", token_cost(F.col("status"), F.col("prompt_tokens"), F.col("completion_tokens"),
                           input_price, output_price)
    )


def distinct_calls(model_replies: DataFrame) -> DataFrame:
    """One row per request id; repeated deliveries of a call are identical copies."""
    return model_replies.dropDuplicates(["request_id"])


def last_attempts(calls: DataFrame, keys=("run_id", "sku")) -> DataFrame:
    """Per ``keys``, the attempt with the latest ``requested_at``, then the largest request id,
    with ``attempts``, the number of attempts."""
    order = [F.col("requested_at").desc(), F.col("request_id").desc()]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (
        calls.withColumn("_rank", F.row_number().over(w))
        .withColumn("attempts", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def call_spacing(calls: DataFrame, keys=("run_id",)) -> DataFrame:
    """Spacing of model calls per ``keys`` from ``requested_at`` (calls without it are left out).

    Columns: ``calls``, ``first_call``, ``last_call``, ``span_seconds``, ``calls_per_minute``
    (calls over the span in minutes; null for a span of zero), ``peak_calls_per_minute`` (most
    calls in one clock minute), and the gaps in seconds between consecutive calls ordered by
    (requested_at, request_id): ``mean_gap_seconds``, ``median_gap_seconds`` and
    ``p95_gap_seconds`` (approximate percentiles) and ``max_gap_seconds``.

    Gaps inside a clock minute come from a window over (keys, minute); the gap into a minute comes
    from a window over one row per active minute. Neither window holds all of a run's calls, so a
    long run with many calls is spread over many tasks.
    """
    keys = list(keys)
    timed = calls.filter(F.col("requested_at").isNotNull()).select(
        *keys, "request_id", "requested_at",
        F.date_trunc("minute", F.col("requested_at")).alias("minute"),
        (F.unix_micros(F.col("requested_at")) / F.lit(1e6)).alias("t"))
    in_minute = Window.partitionBy(*keys, "minute").orderBy("requested_at", "request_id")
    inner_gaps = timed.select(*keys, (F.col("t") - F.lag("t").over(in_minute)).alias("gap")) \
        .filter(F.col("gap").isNotNull())
    minutes = timed.groupBy(*keys, "minute").agg(
        F.count(F.lit(1)).alias("n"), F.min("t").alias("first_t"), F.max("t").alias("last_t"),
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"))
    across = Window.partitionBy(*keys).orderBy("minute")
    edge_gaps = minutes.select(*keys, (F.col("first_t") - F.lag("last_t").over(across)).alias("gap")) \
        .filter(F.col("gap").isNotNull())
    gaps = inner_gaps.unionByName(edge_gaps).groupBy(*keys).agg(
        F.avg("gap").alias("mean_gap_seconds"),
        F.percentile_approx("gap", 0.5).alias("median_gap_seconds"),
        F.percentile_approx("gap", 0.95).alias("p95_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"))
    totals = minutes.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("calls"),
        F.min("first_t").alias("first_t"), F.max("last_t").alias("last_t"),
        F.min("first_at").alias("first_call"), F.max("last_at").alias("last_call"),
        F.max("n").cast("long").alias("peak_calls_per_minute"))
    span = F.col("last_t") - F.col("first_t")
    return totals.join(gaps, keys, "left").select(
        *keys, "calls", "first_call", "last_call", span.alias("span_seconds"),
        F.when(span > 0, F.col("calls") / (span / 60)).alias("calls_per_minute"),
        "peak_calls_per_minute", "mean_gap_seconds", "median_gap_seconds", "p95_gap_seconds",
        "max_gap_seconds")
