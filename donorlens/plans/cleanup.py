"""Cleaning a donation store: every gift once, contradicting records set aside."""

from __future__ import annotations

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.schema import DONATION_COLUMNS
from donorlens.session import fresh_folder
from donorlens.sources.store import write_store

log = logging.getLogger(__name__)


@dataclass
class CleanupCounts:
    """Where the records read went: ``read = kept + repeats + set_aside``."""

    read: int
    kept: int
    repeats: int
    set_aside: int


def clean_store(records: DataFrame, kept_dir: str, aside_dir: str) -> CleanupCounts:
    """Write one record per donation id to ``kept_dir`` and doubtful ones to ``aside_dir``.

    An id whose records are all equal in every column (null equals null) is
    kept once; its other records are repeats.  An id with different
    records is in doubt: all of them are set aside, repeats included, and none is
    chosen.  Records without an id count as records of one id.  Both folders must
    not exist yet.  The counts are also kept beside the store, for ``read_cleanup_counts``.

    Equal records have equal smallest and largest values, so one aggregation
    by id decides, and an id with very many records is combined in each
    task first.
    """
    spark = records.sparkSession
    record = F.struct(*DONATION_COLUMNS)
    gifts = (
        records.groupBy("donation_id")
        .agg(F.min(record).alias("record"), F.max(record).alias("other"), F.count(F.lit(1)).alias("n"))
        .select("record", "n", F.col("record").eqNullSafe(F.col("other")).alias("agree"))
    )
    path = fresh_folder(spark, "gifts")
    gifts.write.partitionBy("agree").parquet(path)
    gifts = spark.read.schema(gifts.schema).parquet(path)

    write_store(gifts.where("agree").select("record.*"), kept_dir)
    doubtful = gifts.where("not agree").select(F.col("record.donation_id").alias("_id"))
    aside = records.join(doubtful, records["donation_id"].eqNullSafe(F.col("_id")), "left_semi")
    write_store(aside, aside_dir)

    found = gifts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("read"),
        F.count_if("agree").alias("kept"),
        F.coalesce(F.sum(F.when(~F.col("agree"), F.col("n"))), F.lit(0)).alias("set_aside"),
    ).first()
    counts = CleanupCounts(found["read"], found["kept"], found["read"] - found["kept"] - found["set_aside"],
                           found["set_aside"])
    row = spark.createDataFrame([tuple(asdict(counts).values())],
                                "read bigint, kept bigint, repeats bigint, set_aside bigint")
    row.coalesce(1).write.mode("errorifexists").parquet(f"{kept_dir.rstrip('/')}-cleanup")
    log.info("cleaned into %s: %s", kept_dir, counts)
    return counts


def read_cleanup_counts(spark: SparkSession, kept_dir: str) -> DataFrame:
    """The counts of the cleanup that made a store: ``[read, kept, repeats, set_aside]``."""
    return spark.read.parquet(f"{kept_dir.rstrip('/')}-cleanup")
