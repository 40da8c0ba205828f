"""The donation record: column names, types and table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

# Money is held exactly, in cents.
MONEY = DecimalType(18, 2)

TEXT_COLUMNS = [
    "donation_id",
    "project_id",
    "donor_city",
    "donor_state",
    "donate_by_teacher",
    "donate_timestamp",
]
AMOUNT_COLUMNS = ["dollar_amount", "support", "total"]
DONATION_COLUMNS = TEXT_COLUMNS + AMOUNT_COLUMNS

DONATION_SCHEMA = StructType(
    [StructField(name, StringType(), True) for name in TEXT_COLUMNS]
    + [StructField(name, MONEY, True) for name in AMOUNT_COLUMNS]
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

