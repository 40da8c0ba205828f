"""Outputs for others: a release of gifts without donor identities, and donor documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.operators.donors import dated_gifts, giving_histories
from donorlens.plans.counts import report_counts
from donorlens.session import fresh_folder

# From the most telling grouping to the least.
RELEASE_LEVELS = [["gift_year", "state", "city"], ["gift_year", "state"], ["gift_year"]]

HISTORY_SCHEMA = (
    "account_id bigint, "
    "gifts array<struct<gift_time:string, donation_id:string, project_id:string, total:decimal(18,2)>>"
)


@dataclass
class ReleaseCounts:
    """Gifts with an account and a readable time: published, or withheld."""

    published: int
    withheld: int


def release_gifts(records: DataFrame, accounts: DataFrame, release_dir: str, min_donors: int = 10) -> ReleaseCounts:
    """Write ``[gift_year, state, city, total]`` of each gift that hides among enough donors.

    A gift names its city and state if the gifts of that year, state and city come from ``min_donors``
    accounts or more.  The others are grouped anew by year and state, then by year alone, and
    published without city, then without state.  What is still too rare is withheld.
    Rows are sorted by what they show, so their order tells nothing more.

    Gifts are cut to five columns and written once.  Accounts are counted after
    repeats are combined in each task, and only the counts of each group meet the gifts.
    """
    spark = records.sparkSession
    path = fresh_folder(spark, "release-gifts")
    dated_gifts(
        records, accounts, "total",
        F.coalesce("donor_state", F.lit("")).alias("state"), F.upper(F.coalesce("donor_city", F.lit(""))).alias("city"),
    ).select(F.year("gift_time").alias("gift_year"), "state", "city", "account_id", "total").write.parquet(path)
    gifts = spark.read.parquet(path)

    donors = gifts.select(*RELEASE_LEVELS[0], "account_id").distinct().withColumn("level", F.lit(None).cast("int"))
    for level, keys in enumerate(RELEASE_LEVELS):
        groups = donors.where("level is null").select(*keys, "account_id").distinct().groupBy(*keys).count()
        safe = groups.where(F.col("count") >= min_donors).select(*keys, F.lit(level).alias("found"))
        donors = donors.join(safe, keys, "left").withColumn("level", F.coalesce("level", "found")).drop("found")
    # All donors of one year, state and city are on one level.
    levels = donors.groupBy(*RELEASE_LEVELS[0]).agg(F.min("level").alias("level")).where("level is not null")

    # The row id follows the written gifts, so it is the same when a lost task runs again. It
    # lets equal rows spread over several sort tasks.
    shown = gifts.withColumn("row", F.monotonically_increasing_id()).join(levels, RELEASE_LEVELS[0]).select(
        "gift_year", F.when(F.col("level") < 2, F.col("state")).alias("state"),
        F.when(F.col("level") < 1, F.col("city")).alias("city"), "total", "row",
    )
    shown.orderBy("gift_year", "state", "city", "total", "row").drop("row").write.mode("errorifexists").parquet(release_dir)
    published = spark.read.parquet(release_dir).count()
    counts = ReleaseCounts(published, gifts.count() - published)
    report_counts(spark, counts, release_dir)
    return counts


def write_giving_histories(records: DataFrame, accounts: DataFrame, documents_dir: str) -> None:
    """Write one JSON text per donor, a line each, to a new folder."""
    histories = giving_histories(records, accounts)
    document = F.to_json(F.struct(*histories.columns), {"ignoreNullFields": "false"})
    histories.select(document.alias("value")).write.mode("errorifexists").text(documents_dir)


def read_giving_histories(spark: SparkSession, documents_dir: str) -> DataFrame:
    """The donor documents of a folder as ``[account_id, gifts]``."""
    return spark.read.schema(HISTORY_SCHEMA).json(documents_dir)
