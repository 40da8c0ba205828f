"""One standard spelling per donor city."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standard_city_names(records: DataFrame) -> DataFrame:
    """Every spelling of a donor city with the standard one: ``[city, records, standard_city]``.

    Spellings belong together when they differ only in case or in surrounding
    spaces.  The one that most records use is the standard; among equals, the
    first by code points.  Records without a city are left out.
    """
    trimmed = F.trim("city")
    spellings = (
        records.select(F.col("donor_city").alias("city"))
        .where(trimmed != "")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("city", "records", trimmed.alias("spelling"), F.upper(trimmed).alias("name"))
    )
    # Counts are negative, so the least pair has most records and then the first text.
    votes = spellings.groupBy("name", "spelling").agg((-F.sum("records")).alias("votes"))
    elected = votes.groupBy("name").agg(F.min(F.struct("votes", "spelling")).alias("first"))
    return spellings.join(elected, "name").select(
        "city", "records", F.col("first.spelling").alias("standard_city")
    )
