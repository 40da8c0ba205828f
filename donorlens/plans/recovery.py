"""Adding gifts to a store that its load rejected for a comma in the donor's city."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from donorlens.plans.counts import report_counts
from donorlens.schema import DONATION_COLUMNS
from donorlens.sources.csv_lines import comma_city_gifts


@dataclass
class RecoveryCounts:
    """What became of the lines that the load rejected."""

    recovered: int
    still_rejected: int


def add_comma_city_gifts(lines: DataFrame, store_dir: str, recovered_dir: str) -> RecoveryCounts:
    """Recover gifts from rejected export lines and add them to the store that holds the rest.

    ``lines`` are those that the store was loaded from.  The recovered gifts are first written to
    ``recovered_dir`` with their ``line_id`` and ``export_file``; the folder must not exist yet,
    so a second run over it fails before the store gets any gift twice.
    """
    spark = lines.sparkSession
    seen = Observation("recovery")
    gifts = comma_city_gifts(lines.select("line_id", "export_file", "line")).observe(
        seen, F.count_if("rejected").alias("rejected"), F.count("gift").alias("recovered")
    )
    gifts.where("gift is not null").select("line_id", "export_file", "gift.*").write.mode("errorifexists").parquet(recovered_dir)
    spark.read.parquet(recovered_dir).select(*DONATION_COLUMNS).write.mode("append").parquet(store_dir)
    found = seen.get
    counts = RecoveryCounts(found["recovered"], found["rejected"] - found["recovered"])
    report_counts(spark, counts, recovered_dir)
    return counts
