"""Giving over time: per calendar month, and as later export files bring late gifts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from donorlens.functions.times import UNDATED, gift_time, month_text
from donorlens.sources.csv_lines import parse_export_lines

SUMS = "decimal(28,2)"


def monthly_trend(records: DataFrame) -> DataFrame:
    """Giving per month with the year's running total and the same month a year before.

    ``[month, gifts, total, year_to_date, year_before]``.  The comparison goes by
    calendar month, so a month without gifts moves nothing.  Records
    without a readable gift time form the month ``undated``, without comparisons.
    """
    months = (
        records.select(month_text(gift_time("donate_timestamp")).alias("month"), "total")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("gifts"), F.sum("total").cast(SUMS).alias("total"))
        # One row per month from here on.
        .withColumn("_year", F.when(F.col("month") != UNDATED, F.substring("month", 1, 4).cast("int")))
        .withColumn("_month", F.substring("month", 6, 2))
    )
    to_date = Window.partitionBy("_year").orderBy("_month")
    last_year = Window.partitionBy("_month").orderBy("_year").rangeBetween(-1, -1)
    dated = F.col("_year").isNotNull()
    return months.select(
        "month",
        "gifts",
        "total",
        F.when(dated, F.sum("total").over(to_date).cast(SUMS)).alias("year_to_date"),
        F.when(dated, F.max("total").over(last_year)).alias("year_before"),
    )


def late_buildup(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """How each month's giving grew with the month in which gifts arrived.

    ``[gift_month, arrival_month, gifts, total, known_total]`` over the accepted
    export lines.  A line arrives when its file was last modified (``file_modified``).
    ``known_total`` is what was known of a gift month by the end of that arrival month.
    """
    parsed = parse_export_lines(lines.select("file_modified", line_col), line_col).where("accepted")
    arrived = (
        parsed.groupBy(
            month_text(gift_time("donate_timestamp")).alias("gift_month"),
            month_text("file_modified").alias("arrival_month"),
        )
        .agg(F.count(F.lit(1)).alias("gifts"), F.sum("total").cast(SUMS).alias("total"))
    )
    so_far = Window.partitionBy("gift_month").orderBy("arrival_month")
    return arrived.withColumn("known_total", F.sum("total").over(so_far).cast(SUMS))
