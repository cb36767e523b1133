"""Which reviews mention which terms: whole words, without regard to case, spacing or accent form.

Both texts and terms come in the normal form of :func:`feedback_digest.functions.text.normal_form`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_LETTER_BEFORE, _NO_LETTER_AFTER = r"(?<!\p{L})", r"(?!\p{L})"


def mentions(text: Column, term: Column) -> Column:
    literal = F.regexp_replace(term, r"([^\p{L}\p{N}\p{M} ])", r"\\$1")
    return F.regexp_like(text, F.concat(F.lit(_NO_LETTER_BEFORE), literal, F.lit(_NO_LETTER_AFTER)))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))


def mentioned_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Every row of ``texts`` (with ``text``) beside each ``term`` that it mentions.

    A text is only searched for terms whose first word it contains, or whose first character if they
    have no word, so texts and terms meet in an equality join.
    """
    other = F.filter(F.split("text", ""), lambda c: F.regexp_like(c, F.lit(r"[^\p{L}\s]")))
    keyed = texts.withColumn("key", F.explode(F.array_distinct(F.concat(_words(F.col("text")), other))))
    first = F.coalesce(F.get(_words(F.col("term")), F.lit(0)), F.substring("term", 1, 1))
    return keyed.join(terms.select("term", first.alias("key")), "key") \
        .filter(mentions(F.col("text"), F.col("term"))).select(*texts.columns, "term")
