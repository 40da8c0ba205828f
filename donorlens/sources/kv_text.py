"""Key/number text: one ``KEY<TAB>NUMBER`` line per row, as per-city total jobs write it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.text import ZERO_NUMBER_PATTERN
from donorlens.schema import MONEY


def parse_kv_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split each line at its first tab into ``key`` and ``amount``.

    The key is the text before the tab, exactly as written.  The rest is read
    as a decimal number (plain or exponent form) rounded half-up to cents.  A
    line without a tab, or whose rest is not a number, fails the job: such
    text is not a report this job wrote, and guessing would hide the problem.
    Other input columns are kept.
    """
    parts = F.split(F.col(line_col), "\t", 2)
    rest = F.get(parts, 1)
    amount = F.when(F.trim(rest).rlike(ZERO_NUMBER_PATTERN), F.lit(0).cast(MONEY)).otherwise(
        rest.try_cast(MONEY)
    )
    checked = (
        F.when(F.size(parts) < 2, F.raise_error(F.concat(F.lit("no tab in line: "), F.col(line_col))))
        .when(amount.isNull(), F.raise_error(F.concat(F.lit("not a number: "), rest)))
        .otherwise(amount)
    )
    return lines.select("*", F.get(parts, 0).alias("key"), checked.cast(MONEY).alias("amount"))


def read_kv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read key/number text files (a file, folder or glob) as ``[key, amount]``."""
    return parse_kv_lines(spark.read.text(path).withColumnRenamed("value", "line")).select(
        "key", "amount"
    )


# What the parse yields, over a ``city_total_lines`` view, for DuckDB.
KV_LINES_PARSED_SQL = """
SELECT line_id,
       substr(line, 1, strpos(line, chr(9)) - 1) AS key,
       CAST(substr(line, strpos(line, chr(9)) + 1) AS DECIMAL(18,2)) AS amount
FROM city_total_lines
"""
