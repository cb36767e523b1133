"""Texts are brought into normal form and cut into tokens once. All comments are made up."""

from pyspark.sql import functions as F

from feedback_digest.functions.text import normal_form, word_count


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_words_are_counted_from_one_normal_form(spark):
    texts = ["a b", " a\t b\n", " A　　b  c\r\n", " ", "", "\n", "a", None, "é  f"]
    rows = spark.createDataFrame([(text,) for text in texts], "comment string")
    form = normal_form(F.col("comment"))
    got = rows.select(form.alias("text"), word_count(form).alias("words")).collect()
    assert [(r.text, r.words) for r in got] == [
        ("a b", 2), ("a b", 2), ("a b c", 3), ("", 0), ("", 0), ("", 0), ("a", 1), (None, None), ("é f", 2)]
    assert plan(rows.filter(word_count(form) > 2)).count("regexp_replace") == 1
