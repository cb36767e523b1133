"""Model requests: the review text cut to the request budget and the two chat messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedback_digest.schemas import ANALYSIS_FIELDS
from feedback_digest.settings import DEFAULTS

SYSTEM_PROMPT = (
    "You are an expert in customer satisfaction. You read product reviews and answer with one "
    "JSON object only, with no text before or after it."
)


def fitted_text(text: Column, budget: int = DEFAULTS.text_budget,
                suffix: str = DEFAULTS.cut_suffix) -> Column:
    """``text`` if it has at most ``budget`` code points, else its first ``budget`` and ``suffix``."""
    return F.when(F.length(text) > budget, F.concat(F.substring(text, 1, budget), F.lit(suffix))) \
        .otherwise(text)


def fit_text_budget(digests: DataFrame, budget: int = DEFAULTS.text_budget,
                    suffix: str = DEFAULTS.cut_suffix) -> DataFrame:
    """Digests with ``prompt_comments`` (the cut text) and ``original_length`` (of the full text).

    Digests built by :func:`budget_digests` carry only the leading comments and the full length;
    plain digests carry the whole text, whose length is taken here."""
    if "original_length" not in digests.columns:
        digests = digests.withColumn("original_length", F.length("all_comments").cast("long"))
    return digests.withColumn("prompt_comments", fitted_text(F.col("all_comments"), budget, suffix))


def mostly_positive(avg_rating: Column, threshold: float = DEFAULTS.positive_threshold) -> Column:
    return avg_rating > F.lit(threshold)


def _user_prompt(total_reviews: Column, text: Column, positive: Column) -> Column:
    keys = ", ".join(ANALYSIS_FIELDS)
    tone = F.when(
        positive,
        F.lit("Most customers are satisfied: open with what they praise, and put any criticism "
              "last, presented as the view of a minority. "),
    ).otherwise(F.lit(""))
    return F.concat(
        F.lit("Here are "), total_reviews.cast("string"),
        F.lit(" customer reviews of one product, separated by ' | ':\n\n"), text,
        F.lit("\n\nWrite a 3 to 4 sentence overview without numeric ratings. "), tone,
        F.lit("Answer with one JSON object with exactly these keys: " + keys + ". "
              "global_analysis, positive_summary, negative_summary and improvement_suggestions are "
              "texts of 2 to 3 sentences; key_themes and standout_features are lists of short "
              "texts; sentiment_distribution maps très_positif, positif, neutre, négatif and "
              "très_négatif to the estimated number of 5, 4, 3, 2 and 1 star reviews."),
    )


def build_requests(fitted: DataFrame, threshold: float = DEFAULTS.positive_threshold) -> DataFrame:
    """One request per digest: ``messages`` (system, then user) and ``mostly_positive``."""
    positive = mostly_positive(F.col("avg_rating"), threshold)
    message = lambda role, content: F.struct(F.lit(role).alias("role"), content.alias("content"))
    return fitted.withColumn("mostly_positive", positive).withColumn(
        "messages",
        F.array(
            message("system", F.lit(SYSTEM_PROMPT)),
            message("user", _user_prompt(F.col("total_reviews"), F.col("prompt_comments"), positive)),
        ),
    )
