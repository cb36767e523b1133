"""Stratified, recency-ordered samples of reviews.

A stratum is the commented current reviews of one (product, rating). The proportional sampler
keeps the newest ``round(n * fraction)`` reviews of each stratum (at least ``floor``); the capped
sampler keeps the newest ``cap``. Neither is random: reviews are ranked by ``review_date``
descending (NULL last), then ``review_id``.

Ranking is split so that no task has to sort a whole stratum. A product can hold a large share of
all reviews, so a window partitioned by (product, rating) would put that product's strata into a
handful of tasks. Instead the rank is computed as

    rank = (reviews of the stratum on newer dates) + (position among the same date, by review_id)

The first term comes from per-date counts, a small table after a map-side combine; the second is a
window partitioned by (product, rating, date). Dates that lie wholly beyond a stratum's quota are
dropped by the join before any sorting happens.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedback_digest.settings import DEFAULTS

STRATUM = ["sku", "rating"]
# A review's day as a number that is never NULL: reviews without a date share one before all others.
# The join and the window below then need the same partitioning, and reviews are shuffled once for both.
DAY_GROUP = ["sku", "rating", "_day"]


def _with_day(eligible: DataFrame) -> DataFrame:
    return eligible.withColumn("_day", F.coalesce(F.unix_date("review_date"), F.lit(-(1 << 31)).cast("int")))


def quota(n: Column, fraction: Decimal = DEFAULTS.sample_fraction,
          floor: int = DEFAULTS.stratum_floor) -> Column:
    """``max(floor, n * fraction)`` rounded half away from zero in exact decimal arithmetic."""
    exact = n.cast("decimal(20,0)") * F.lit(Decimal(str(fraction)))
    return F.greatest(F.lit(floor).cast("long"), F.round(exact, 0).cast("long"))


def rating_distribution(current: DataFrame) -> DataFrame:
    """Commented reviews per (product, rating), a NULL rating being its own group, and the number
    of rating groups of each product."""
    counts = (
        current.filter(F.col("comment").isNotNull() & F.col("sku").isNotNull())
        .groupBy(*STRATUM)
        .agg(F.count(F.lit(1)).alias("count_per_rating"))
    )
    return counts.withColumn("rating_levels", F.count(F.lit(1)).over(Window.partitionBy("sku")))


def stratum_quotas(eligible: DataFrame, fraction: Decimal = DEFAULTS.sample_fraction,
                   floor: int = DEFAULTS.stratum_floor) -> DataFrame:
    """Size ``n`` and ``quota`` of every (product, rating) stratum."""
    return (
        eligible.groupBy(*STRATUM)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("quota", quota(F.col("n"), fraction, floor))
    )


def _kept_days(days: DataFrame, stratum: list[str], stratum_limit) -> DataFrame:
    """From the reviews per day of each stratum (``day_n``): how many reviews of the stratum are newer
    than the day (``before``), the stratum's size and its limit. Only days that can still hold a kept
    review are returned."""
    newest_first = Window.partitionBy(*stratum).orderBy(F.desc("_day"))
    whole = Window.partitionBy(*stratum)
    days = (
        days.withColumn(
            "before",
            F.coalesce(
                F.sum("day_n").over(newest_first.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ).cast("long"),
        )
        .withColumn("n", F.sum("day_n").over(whole).cast("long"))
        .withColumn("quota", stratum_limit(F.col("n")))
    )
    return days.filter(F.col("before") < F.col("quota")).select(*stratum, "_day", "before", "n", "quota")


def _newest(joined: DataFrame, stratum: list[str]) -> DataFrame:
    """Reviews of kept days, each with its rank in the stratum, up to the stratum's limit."""
    same_day = Window.partitionBy(*stratum, "_day").orderBy("review_id")
    return (
        joined.withColumn(
            "recency_rank", (F.col("before") + F.row_number().over(same_day)).cast("long")
        )
        .filter(F.col("recency_rank") <= F.col("quota"))
        .drop("before", "_day")
    )


def _ranked_sample(eligible: DataFrame, stratum_limit, size_column: str | None = None) -> DataFrame:
    eligible = _with_day(eligible)
    days = _kept_days(eligible.groupBy(*DAY_GROUP).agg(F.count(F.lit(1)).alias("day_n")), STRATUM, stratum_limit)
    days = days.withColumnRenamed("n", size_column) if size_column else days.drop("n")
    joined = eligible.join(days, DAY_GROUP).select(
        *eligible.columns, *(c for c in days.columns if c not in DAY_GROUP))
    return _newest(joined, STRATUM)


def proportional_sample(eligible: DataFrame, fraction: Decimal = DEFAULTS.sample_fraction,
                        floor: int = DEFAULTS.stratum_floor, size_column: str | None = None) -> DataFrame:
    """The newest ``quota`` reviews of each stratum, with ``recency_rank``, ``quota`` and, if
    ``size_column`` names it, the number of reviews in the stratum."""
    return _ranked_sample(eligible, lambda n: quota(n, fraction, floor), size_column)


def proportional_samples_at(versions: DataFrame, moments: list[Column], fraction: Decimal = DEFAULTS.sample_fraction,
                            floor: int = DEFAULTS.stratum_floor) -> DataFrame:
    """The proportional sample as it would have been at each of several instants, in one pass.

    ``versions`` holds every version of the reviews with ``ingested_at`` and ``valid_to``, when the next
    version arrived. Only what arrived before an instant was known then. ``moment`` in the result is the
    place of the instant in ``moments``, which must ascend.

    A version is current over a run of instants, so days are counted per run first and repeated for each
    instant as counts. Reviews themselves are repeated only for the instants whose sample may hold them."""
    def passed(at: str) -> Column:
        return F.size(F.filter(F.array(*moments), lambda moment: moment <= F.col(at)))

    spans = _with_day(versions.filter(F.col("ingested_at").isNotNull())).withColumns({
        "_first": passed("ingested_at"),
        "_end": F.when(F.col("valid_to").isNull(), F.lit(len(moments))).otherwise(passed("valid_to")),
    }).filter("_first < _end").drop("valid_to")
    days = (spans.groupBy(*DAY_GROUP, "_first", "_end").agg(F.count(F.lit(1)).alias("day_n"))
            .withColumn("moment", F.explode(F.sequence("_first", F.col("_end") - 1)))
            .groupBy("moment", *DAY_GROUP).agg(F.sum("day_n").alias("day_n")))
    stratum = ["moment", *STRATUM]
    kept = _kept_days(days, stratum, lambda n: quota(n, fraction, floor)).drop("n")
    joined = spans.join(kept, DAY_GROUP).filter("moment >= _first AND moment < _end").drop("_first", "_end")
    return _newest(joined, stratum)


def admitted_by_trust(eligible: DataFrame, trust: DataFrame, seed: int) -> DataFrame:
    """Reviews admitted independently, each with its account's ``trust`` as probability.

    ``trust`` holds (user_id, trust) of the accounts below 1; all others, and reviews without an
    account, are always admitted. A hash of the seed and the review id decides, so the same seed and
    input give the same reviews however the rows are spread."""
    steps = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), "review_id"), F.lit(steps)) / F.lit(float(steps))
    weighed = eligible.join(trust, "user_id", "left").withColumn("trust", F.coalesce("trust", F.lit(1.0)))
    return weighed.filter(draw < F.col("trust"))


def capped_sample(eligible: DataFrame, cap: int = DEFAULTS.per_rating_cap) -> DataFrame:
    """At most the ``cap`` newest reviews of each stratum (``quota`` is the stratum's limit)."""
    return _ranked_sample(eligible, lambda n: F.least(n, F.lit(cap).cast("long")))


def within_lookback(reviews: DataFrame, as_of, days: int = DEFAULTS.lookback_days) -> DataFrame:
    """Reviews dated after ``as_of - days`` and at most ``as_of``; NULL dates are out."""
    as_of_col = F.lit(as_of).cast("date")
    d = F.col("review_date")
    return reviews.filter((d > F.date_sub(as_of_col, days)) & (d <= as_of_col))


def for_product(reviews: DataFrame, sku=None) -> DataFrame:
    """Reviews of one product, compared exactly as data; ``None`` or ``''`` keeps all."""
    if sku is None or sku == "":
        return reviews
    return reviews.filter(F.col("sku") == F.lit(sku))
