"""Licences that a text names or grants, found by ordered signature rules.

A text is normalised to lower-case words with single spaces. Keywords decide which of the rules are
tried on it. Every match of a rule is an interval of word numbers; a match is dropped if it lies inside
one of higher priority or inside a longer one of equal priority, so "lesser general public license 2 1"
is not also reported as version 2 or as the plain GPL's rule. The three base phrases are counted apart and never dropped.

All of it is SQL expressions within one row: no shuffle, and equal rows give equal results. A null
text is an empty one: no words, no labels, score 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedback_digest.llm.license_rules import Rule, build_rules

#: Phrases that every scan counts, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
BASE_CONFIDENCE = 0.5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def normalised_words(text: Column) -> Column:
    """Lower-case words, each with one space before and after; ' ' for a text without words."""
    spaced = F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS, " ")
    return F.regexp_replace(F.concat(F.lit(" "), spaced, F.lit(" ")), "^  +|  +$", " ")


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """Intervals [first, last) of word numbers in which the pattern matches whole words."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    found = F.regexp_extract_all(words, whole, F.lit(0))
    # What lies before each match tells its place: as many words as spaces, less the leading one.
    steps = F.arrays_zip(F.split(words, whole, -1).alias("gap"), found.alias("match"))
    start = F.struct(F.lit(-1).alias("at"), F.array().cast("array<struct<first:int,last:int>>").alias("out"))

    def walk(state: Column, step: Column) -> Column:
        first = (state["at"] + _spaces(step["gap"])).cast("int")
        last = (first + _spaces(step["match"])).cast("int")
        place = F.struct(first.alias("first"), (last + 1).cast("int").alias("last"))
        return F.struct(last.alias("at"), F.concat(state["out"], F.array(place)).alias("out"))

    return F.when(F.size(found) > 0,
                  F.aggregate(F.slice(steps, F.lit(1), F.size(found)), start, walk, lambda s: s["out"])) \
        .otherwise(F.array().cast("array<struct<first:int,last:int>>"))


def _rules_by_keyword(rules: Sequence[Rule]) -> Column:
    groups: dict[str, list[Column]] = {}
    for rule in rules:
        groups.setdefault(rule.keyword, []).append(F.struct(
            F.lit(rule.label).alias("label"), F.lit(rule.pattern).alias("pattern"),
            F.lit(rule.priority).alias("priority"), F.lit(rule.confidence).alias("confidence")))
    return F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.array(*group).alias("rules"))
                     for keyword, group in groups.items()])


def _detections(words: Column, rules: Sequence[Rule]) -> Column:
    """Every match of every rule whose keyword the text contains."""
    tried = F.flatten(F.transform(F.filter(_rules_by_keyword(rules), lambda g: F.contains(words, g["keyword"])),
                                  lambda g: g["rules"]))
    return F.flatten(F.transform(tried, lambda rule: F.transform(
        _places(words, rule["pattern"]),
        lambda place: F.struct(place["first"].alias("first"), place["last"].alias("last"),
                               rule["priority"].alias("priority"), rule["label"].alias("label"),
                               rule["confidence"].alias("confidence")))))


def _kept(found: Column) -> Column:
    """Detections that no other one of higher priority, and no longer one of equal priority, contains."""
    def length(place: Column) -> Column:
        return place["last"] - place["first"]

    return F.filter(found, lambda own: ~F.exists(found, lambda other: (
        (other["first"] <= own["first"]) & (other["last"] >= own["last"])
        & ((other["priority"] > own["priority"])
           | ((other["priority"] == own["priority"]) & (length(other) > length(own)))))))


def _labels(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan(documents: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per document: doc_id, n_words, places of the base phrases (n_base, first_word, last_word),
    base_labels, labels and the confidence of the surest detection as score."""
    rules = build_rules() if rules is None else rules
    phrases = F.lit("|".join(BASE_PHRASES))
    base = F.map_from_arrays(F.array(*map(F.lit, BASE_PHRASES)), F.array(*map(F.lit, BASE_PHRASES.values())))
    words = F.col("words")
    named = F.filter(F.array(*map(F.lit, BASE_PHRASES)),
                     lambda phrase: F.contains(words, F.concat(F.lit(" "), phrase, F.lit(" "))))
    return (documents.select("doc_id", normalised_words(F.col("text")).alias("words"))
            .select("doc_id", (_spaces(words) - 1).cast("long").alias("n_words"),
                    _places(words, phrases).alias("base"),
                    F.transform(named, lambda phrase: base[phrase]).alias("base_labels"),
                    _detections(words, rules).alias("found"))
            .withColumn("found", _kept(F.col("found")))
            .select("doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
                    F.array_min("base")["first"].cast("long").alias("first_word"),
                    F.array_max("base")["first"].cast("long").alias("last_word"),
                    _labels(F.col("base_labels")).alias("base_labels"),
                    _labels(F.concat("base_labels", F.transform("found", lambda d: d["label"]))).alias("labels"),
                    F.greatest(F.coalesce(F.array_max(F.transform("found", lambda d: d["confidence"])), F.lit(0.0)),
                               F.when(F.size("base") > 0, BASE_CONFIDENCE).otherwise(0.0)).alias("score")))
