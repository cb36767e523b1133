"""Declared schemas of the input tables and of the intermediate and output tables."""

from __future__ import annotations

from pyspark.sql import types as T

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.LongType()),
    T.StructField("comment", T.StringType()),
    T.StructField("review_date", T.DateType()),
    T.StructField("ingested_at", T.TimestampType()),
])

PRODUCT_LIST = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MODEL_REPLIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply_text", T.StringType()),
    T.StructField("prompt_tokens", T.LongType()),
    T.StructField("completion_tokens", T.LongType()),
    T.StructField("error", T.StringType()),
])

STRINGS = T.ArrayType(T.StringType())

SUMMARIES = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("summary_date", T.DateType()),
    T.StructField("total_reviews_analyzed", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("review_period_start", T.DateType()),
    T.StructField("review_period_end", T.DateType()),
    T.StructField("global_analysis", T.StringType()),
    T.StructField("positive_summary", T.StringType()),
    T.StructField("negative_summary", T.StringType()),
    T.StructField("key_themes", STRINGS),
    T.StructField("sentiment_distribution", T.StringType()),
    T.StructField("improvement_suggestions", T.StringType()),
    T.StructField("standout_features", STRINGS),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("processing_cost", T.DoubleType()),
])

STOP_TERMS = T.StructType([
    T.StructField("term", T.StringType()),
    T.StructField("lang", T.StringType()),
])

DIGESTS = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("all_comments", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("period_start", T.DateType()),
    T.StructField("period_end", T.DateType()),
])

MESSAGES = T.ArrayType(T.StructType([
    T.StructField("role", T.StringType()),
    T.StructField("content", T.StringType()),
]))

# Fields of one analysis, in the order the request names them.
ANALYSIS_FIELDS = (
    "global_analysis",
    "positive_summary",
    "negative_summary",
    "key_themes",
    "sentiment_distribution",
    "improvement_suggestions",
    "standout_features",
)

# Keys a reply must carry; the overview alone may be absent.
REQUIRED_ANALYSIS_KEYS = ANALYSIS_FIELDS[1:]

# Star buckets of the sentiment object, from five stars down to one.
SENTIMENT_KEYS = ("très_positif", "positif", "neutre", "négatif", "très_négatif")

OUTCOMES = T.StructType([
    T.StructField("sku", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("total_reviews", T.LongType()),
    T.StructField("cost", T.DoubleType()),
])


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def require(df, schema: T.StructType, table: str):
    """Return ``df`` projected to ``schema``'s columns; raise if one is missing or mistyped."""
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {have[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*[field.name for field in schema.fields])
