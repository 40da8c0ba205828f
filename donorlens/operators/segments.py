"""Donor segments: accounts of similar recency, frequency and amount of giving."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.operators.donors import SUMS, dated_gifts
from donorlens.session import fresh_folder

MEASURES = ["recency", "gifts", "amount"]


def donor_measures(records: DataFrame, accounts: DataFrame) -> DataFrame:
    """``[account_id, recency, gifts, amount]``: days from the donor's last gift to the
    last of all, number of records, and their exact sum."""
    spark = records.sparkSession
    path = fresh_folder(spark, "donor-measures")
    dated_gifts(records, accounts, "total").groupBy("account_id").agg(
        F.max(F.to_date("gift_time")).alias("last"), F.count(F.lit(1)).alias("gifts"), F.sum("total").cast(SUMS).alias("amount")
    ).write.parquet(path)
    donors = spark.read.parquet(path)
    latest = donors.agg(F.max("last")).first()[0]
    return donors.select("account_id", F.date_diff(F.lit(latest), "last").alias("recency"), "gifts", "amount")


def donor_segments(measures: DataFrame, segments: int = 5, starts: int = 4, seed: int = 1) -> DataFrame:
    """Add ``segment`` (from 1) to donor measures, by k-means over all donors.

    Donors are compared by the logarithm of each measure (a negative amount as 0), scaled to
    mean 0 and deviation 1; a measure that is the same for all donors tells none apart.
    Of several random starts, the one with the closest segments is kept.  There are
    fewer segments if fewer donors differ.
    """
    logs = measures.select("*", *[F.log1p(F.greatest(F.col(m).cast("double"), F.lit(0.0))).alias(f"_{m}") for m in MEASURES])
    scale = logs.agg(*[f(f"_{m}").alias(f"{name}_{m}") for m in MEASURES for name, f in
                       (("mean", F.mean), ("deviation", F.stddev_pop))]).first()
    if scale["mean_gifts"] is None:
        return measures.withColumn("segment", F.lit(None).cast("int"))
    scaled = [(F.col(f"_{m}") - scale[f"mean_{m}"]) / (scale[f"deviation_{m}"] or 1.0) for m in MEASURES]
    points = logs.select(*measures.columns, array_to_vector(F.array(*scaled)).alias("_point"))
    # Only the row solver copes with fewer different donors than segments.
    kmeans = KMeans(k=segments, featuresCol="_point", predictionCol="_segment", maxIter=200, solver="row")
    models = [kmeans.setSeed(seed + n).fit(points) for n in range(starts)]
    best = min(models, key=lambda model: (-sum(size > 0 for size in model.summary.clusterSizes), model.summary.trainingCost))
    return best.transform(points).select(*measures.columns, (F.col("_segment") + 1).alias("segment"))
