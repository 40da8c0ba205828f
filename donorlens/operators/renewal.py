"""How likely donors are to give again, learnt from what they did in earlier years."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.donors import dated_gifts
from donorlens.session import fresh_folder

FEATURES = ["log_gifts", "log_amount", "active_years", "active_share", "gave_last_year", "log_since", "log_age"]


def giving_years(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """``[account_id, year, gifts, amount]``: what each donor gave in each year."""
    spark = records.sparkSession
    path = fresh_folder(spark, "giving-years")
    gifts = dated_gifts(records, accounts, "total")
    gifts.groupBy("account_id", F.year("gift_time").alias("year")).agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("total").cast("double").alias("amount")
    ).write.parquet(path)
    return spark.read.parquet(path)


def _histories(years: DataFrame, cutoffs: list[int]) -> DataFrame:
    """Donors as they were known before each cutoff year, and whether they gave in it."""
    known = F.col("year") < F.col("cutoff")
    seen = years.select("*", F.explode(F.array(*map(F.lit, cutoffs))).alias("cutoff")).where("year <= cutoff")
    donors = seen.groupBy("account_id", "cutoff").agg(
        F.max((~known).cast("double")).alias("gave"),
        F.count_if(known).alias("active"),
        F.min(F.when(known, F.col("year"))).alias("first"),
        F.max(F.when(known, F.col("year"))).alias("last"),
        F.sum(F.when(known, F.col("gifts"))).alias("gifts"),
        F.sum(F.when(known, F.col("amount"))).alias("amount"),
    ).where("active > 0")
    age, since = F.col("cutoff") - F.col("first"), F.col("cutoff") - F.col("last")
    return donors.select(
        "account_id", "cutoff", "gave",
        F.log1p("gifts").alias("log_gifts"),
        F.log1p(F.greatest("amount", F.lit(0.0))).alias("log_amount"),
        F.col("active").cast("double").alias("active_years"),
        (F.col("active") / age).alias("active_share"),
        (since == 1).cast("double").alias("gave_last_year"),
        F.log(since).alias("log_since"),
        F.log(age).alias("log_age"),
    )


def renewal_forecast(years: DataFrame, year: int, learn_years: int = 3) -> DataFrame:
    """``[account_id, probability]`` that each donor known before ``year`` gives in it.

    A logistic regression learns from the ``learn_years`` years before: who of the donors
    known by then gave.  Nothing from ``year`` on is read.  Without an earlier year
    to learn from, every probability is 0.5.
    """
    past = years.where(F.col("year") < year)
    known = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lessons = known.transform(_histories(past, list(range(year - learn_years, year))))
    donors = _histories(past, [year])
    if lessons.isEmpty():
        return donors.select("account_id", F.lit(0.5).alias("probability"))
    model = LogisticRegression(labelCol="gave", regParam=1e-4).fit(lessons)
    # The fitted model holds the session, which can't be sent to tasks once a job has observed
    # metrics in it, so only the coefficients go into the plan.
    odds = sum((F.col(name) * float(c) for name, c in zip(FEATURES, model.coefficients, strict=True)), F.lit(model.intercept))
    return donors.select("account_id", (1 / (1 + F.exp(-odds))).alias("probability"))


def forecast_error(forecast: DataFrame, years: DataFrame, year: int) -> DataFrame:
    """One row on how a forecast did: ``[donors, gave_share, error, plain_error]``.

    ``error`` is the mean squared difference from what donors did in ``year``;
    ``plain_error`` is that of giving everyone the true share of donors who gave.
    """
    gave = years.where(F.col("year") == year).select("account_id", F.lit(1.0).alias("gave"))
    judged = forecast.join(gave, "account_id", "left").fillna(0.0, ["gave"])
    share = F.mean("gave")
    return judged.agg(
        F.count(F.lit(1)).alias("donors"), share.alias("gave_share"),
        F.mean(F.pow(F.col("probability") - F.col("gave"), 2)).alias("error"), (share * (1 - share)).alias("plain_error"),
    )
