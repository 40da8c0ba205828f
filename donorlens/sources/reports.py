"""Text reports: results written as tab-separated lines, one file per partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.text import listing_line, sort_key_text


def _c(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


# Report layouts: each maps a result row to one line of text.
LAYOUTS = {
    # CITY<TAB>total
    "sum": lambda: F.concat_ws("\t", _c("city"), _c("total")),
    # total<TAB>CITY
    "ranked": lambda: F.concat_ws("\t", _c("total"), _c("city")),
    # amount<TAB>key
    "ranked_kv": lambda: F.concat_ws("\t", _c("amount"), _c("key")),
    # state<TAB>average:A,count:N
    "average": lambda: F.concat(
        _c("state"),
        F.lit("\taverage:"),
        F.col("average").cast("string"),
        F.lit(",count:"),
        F.col("count").cast("string"),
    ),
    # state<TAB>median:M,stdDev:S
    "spread": lambda: F.concat(
        _c("state"),
        F.lit("\tmedian:"),
        F.col("median").cast("string"),
        F.lit(",stdDev:"),
        F.col("std_dev").cast("string"),
    ),
    # bucket<TAB>N
    "counts": lambda: F.concat_ws("\t", _c("state_bucket"), _c("count")),
    # the listing line of a record
    "records": lambda: listing_line(),
    # [state:S, city:C, total:T]<TAB>listing line
    "sorted": lambda: F.concat(sort_key_text(), F.lit("\t"), listing_line()),
}


def report_lines(df: DataFrame, layout: str) -> DataFrame:
    """The report's lines, as a one-column ``value`` DataFrame in the input's order."""
    return df.select(LAYOUTS[layout]().alias("value"))


def record_lines(records: DataFrame) -> DataFrame:
    """Every record as one ``id,[project,city,state,teacher,timestamp,amount,support,total]`` line."""
    return records.select(listing_line().alias("line"))


def write_text_report(df: DataFrame, path: str, layout: str,
                      partition_by: str | None = None) -> None:
    """Write ``df`` as report lines into a new text folder; an existing folder is refused.

    Each partition writes its own part file in partition order, so an ordered
    input gives part files whose concatenation is in order.  With
    ``partition_by``, each value of that column gets its own sub-folder, in the
    order of ``position``.
    """
    if partition_by:
        # The writer needs rows sorted by folder.  Sorting by position as well keeps
        # it from adding a sort of its own, which loses the order once a task spills.
        ordered = df.sortWithinPartitions(partition_by, "position")
        out = ordered.select(LAYOUTS[layout]().alias("value"), F.col(partition_by))
        out.write.mode("errorifexists").partitionBy(partition_by).text(path)
    else:
        report_lines(df, layout).write.mode("errorifexists").text(path)
