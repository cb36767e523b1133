"""Text helpers: white-space stripping, Unicode normalisation and term extraction.

Everything except NFC normalisation is a built-in Spark expression. NFC has no built-in, so it is a
vectorised pandas UDF over Arrow batches; it only ever sees one column of text.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# The characters with the Unicode White_Space property: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad to hair space,
# line separator, paragraph separator, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# A term: a run of letters at least this long.
MIN_TERM_LETTERS = 4


def strip_space(text: Column) -> Column:
    """``text`` without Unicode white space at either end."""
    return F.regexp_replace(text, f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def is_blank(text: Column) -> Column:
    """True for a non-NULL text made only of Unicode white space (the empty text included)."""
    return F.regexp_like(text, F.lit(f"^{UNICODE_SPACE_CLASS}*$"))


@pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form; NULL stays NULL."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def folded(text: Column) -> Column:
    """NFC-normalised, lower-cased text: the form every term statistic reads."""
    return F.lower(nfc(text))


def normal_form(text: Column) -> Column:
    """NFC, lower case, white-space runs made one space, trimmed: how copied texts are compared."""
    # Single spaces, which are most white space, are no match: they stay as they are.
    other = f"[{UNICODE_SPACE_CLASS}&&[^ ]]{UNICODE_SPACE_CLASS}*| {UNICODE_SPACE_CLASS}+"
    return F.trim(F.regexp_replace(folded(text), other, " "))


def word_count(text: Column) -> Column:
    """Number of space-separated words of a text in normal form ('' has none)."""
    # ``text`` stands here once: in a filter, Spark works an expression out anew wherever it stands.
    return F.size(F.array_remove(F.split(text, " "), ""))


def letter_runs(text: Column) -> Column:
    """Maximal runs of letters of ``text``, in order, repeats kept."""
    return F.regexp_extract_all(text, F.lit("\\p{L}+"), 0)


def distinct_terms(text: Column, min_letters: int = MIN_TERM_LETTERS) -> Column:
    """Distinct letter runs of at least ``min_letters`` letters of an already folded text."""
    runs = letter_runs(text)
    return F.array_distinct(F.filter(runs, lambda t: F.length(t) >= min_letters))


def stop_list(stop_terms: DataFrame) -> DataFrame:
    """Lower-cased stop terms, one row each."""
    return stop_terms.select(F.lower("term").alias("term")).distinct()


def review_terms(rows: DataFrame, keys: list[str], stop_terms: DataFrame,
                 text: str = "comment", min_letters: int = MIN_TERM_LETTERS) -> DataFrame:
    """One row per (``keys``..., term) for every distinct term of each row's text.

    Stop terms are removed with an anti join; the stop list is a small fixed table, so the planner
    broadcasts it when its statistics say it fits, and falls back to a shuffle join otherwise.
    """
    exploded = rows.select(
        *keys, F.explode(distinct_terms(folded(F.col(text)), min_letters)).alias("term")
    )
    return exploded.join(stop_list(stop_terms), "term", "left_anti")
