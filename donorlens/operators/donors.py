"""Figures about donors: gifts matched to the account behind them.

Two large tables meet in these operators, so the join shuffles both by gift id.
Adaptive execution splits a partition that a much repeated gift id
fills.  Everything after the join is combined in each task before it
is sent on, so an account with very many gifts is no heavier than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from donorlens.functions.times import gift_time, gift_time_text
from donorlens.operators.filters import has_state

SUMS = "decimal(28,2)"


def with_accounts(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Records with the ``account_id`` of their gift; those without an account go.

    ``accounts`` lists each donation id once.
    """
    known = accounts.where("account_id is not null").select("donation_id", "account_id")
    return records.join(known, "donation_id")


def dated_gifts(records: DataFrame, accounts: DataFrame, *columns: str | Column) -> DataFrame:
    """``account_id``, ``gift_time`` and the named columns of every record that has both an
    account and a readable gift time; repeated records all count."""
    timed = records.select("donation_id", gift_time("donate_timestamp").alias("gift_time"), *columns)
    return with_accounts(timed.where("gift_time is not null"), accounts).drop("donation_id")


def retention_cohorts(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """How many donors of each first-gift year gave again in later years.

    ``[cohort_year, years_later, donors, retention]``: ``donors`` accounts of the
    cohort gave in that year, ``retention`` is their share of the cohort.  Records
    without a readable gift time or an account take no part.
    """
    dated = records.select("donation_id", F.year(gift_time("donate_timestamp")).alias("year"))
    gifts = with_accounts(dated.where("year is not null"), accounts)
    # An account has few distinct years, however many gifts it made.
    donors = gifts.groupBy("account_id").agg(F.collect_set("year").alias("years"))
    active = donors.select(F.array_min("years").alias("cohort_year"), F.explode("years").alias("year"))
    counts = active.groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_later")).agg(
        F.count(F.lit(1)).alias("donors")
    )
    # Every account of a cohort gave in its first year, so that row counts them all.
    first = F.first("donors").over(Window.partitionBy("cohort_year").orderBy("years_later"))
    return counts.withColumn("retention", F.col("donors") / first)


def repeat_donors_by_state(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Donors per state as written, and those who made several gifts there.

    ``[state, donors, repeat_donors, repeat_share]``.  A gift is one donation id,
    however many records hold it.  Comparing the smallest id with the largest
    tells one gift from several without keeping a list of ids.
    """
    gifts = with_accounts(has_state(records).select("donation_id", F.col("donor_state").alias("state")), accounts)
    donors = gifts.groupBy("state", "account_id").agg(
        (F.min("donation_id") < F.max("donation_id")).alias("repeated")
    )
    counts = donors.groupBy("state").agg(
        F.count(F.lit(1)).alias("donors"), F.count_if("repeated").alias("repeat_donors")
    )
    return counts.withColumn("repeat_share", F.col("repeat_donors") / F.col("donors"))


def yearly_changes(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each year's change in giving by what donors did: ``[year, change, donors, amount]``.

    Against the year before, an account is ``new`` (it never gave earlier), ``returned``
    (it did, but not in that year), ``increased``, ``unchanged``, ``decreased`` or
    ``lapsed`` (it gave then and doesn't now).  ``amount`` is the giving of these donors less
    that of the year before, so a year's amounts add up to the change in all giving.
    Years end with the latest gift: nobody has lapsed in a year without data.
    """
    gifts = dated_gifts(records, accounts, "total")
    # A donor has one row per year of giving from here on.
    giving = gifts.groupBy("account_id", F.year("gift_time").alias("year")).agg(F.sum("total").cast(SUMS).alias("given"))
    by_year = Window.partitionBy("account_id").orderBy("year")
    year, given = F.col("year"), F.col("given")
    years = giving.select(
        "year", "given", F.lag("year").over(by_year).alias("earlier"), F.lag("given").over(by_year).alias("before"),
        F.lead("year").over(by_year).alias("next"),
    )
    gain = F.when(F.col("earlier") == year - 1, given - F.col("before")).otherwise(given)
    change = (
        F.when(F.col("earlier").isNull(), "new").when(F.col("earlier") < year - 1, "returned")
        .when(gain > 0, "increased").when(gain < 0, "decreased").otherwise("unchanged")
    )
    this_year = F.struct(year.alias("year"), change.alias("change"), gain.cast(SUMS).alias("amount"))
    year_after = F.struct((year + 1).alias("year"), F.lit("lapsed").alias("change"), (-given).cast(SUMS).alias("amount"))
    stopped = F.col("next").isNull() | (F.col("next") > year + 1)
    changes = years.select(F.inline(F.when(stopped, F.array(this_year, year_after)).otherwise(F.array(this_year))))
    totals = changes.groupBy("year", "change").agg(
        F.count(F.lit(1)).alias("donors"), F.sum("amount").cast(SUMS).alias("amount")
    )
    # At most six rows a year are left, so one task may look at all of them.
    latest = F.max(F.when(F.col("change") != "lapsed", F.col("year"))).over(Window.partitionBy())
    return totals.withColumn("latest", latest).where("year <= latest").drop("latest")


def giving_histories(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """One nested document per donor: ``[account_id, gifts]``, gifts in time order.

    A gift holds ``gift_time`` (always with milliseconds; null if unreadable),
    ``donation_id``, ``project_id`` and ``total``.  Gifts equal in all four are listed once,
    undated gifts come last, and ties go by the other fields.  Repeats are dropped before
    a donor's gifts meet.  A document is one row, so a donor's distinct gifts must
    fit into one row of Spark (2 GB).
    """
    gifts = with_accounts(
        records.select(gift_time_text("donate_timestamp").alias("gift_time"), "donation_id", "project_id", "total"), accounts
    ).select("account_id", F.col("gift_time").isNull().alias("undated"), "gift_time", "donation_id", "project_id", "total")
    listed = gifts.distinct().groupBy("account_id").agg(
        F.sort_array(F.collect_list(F.struct("undated", "gift_time", "donation_id", "project_id", "total"))).alias("gifts")
    )
    return listed.withColumn("gifts", F.transform("gifts", lambda gift: gift.dropFields("undated")))
