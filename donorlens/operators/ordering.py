"""Global sorts, sorted outputs, ranking and top-k over donation records.

Every order here is computed by Spark's range-partitioned sort, so no output
is produced by a single task; positions along an order come from
``donorlens.operators.positions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.hashing import hash_bucket
from donorlens.operators.filters import has_state, non_teacher_with_city
from donorlens.operators.positions import number_rows, number_rows_within, sorted_and_frozen
from donorlens.schema import DONATION_COLUMNS


def state_city_total_order() -> list[Column]:
    """The order K: state and city lower-cased ascending (a null city as empty),
    then total descending; the donation id breaks ties, so large groups of
    equal keys still split across range partitions."""
    return [
        F.lower(F.col("donor_state")).asc(),
        F.lower(F.coalesce(F.col("donor_city"), F.lit(""))).asc(),
        F.col("total").desc(),
        F.col("donation_id").asc(),
    ]


def rank_descending(df: DataFrame, amount: str, key: str, name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Every row with its 1-based ``name`` in the order of ``amount`` descending.

    Ties keep all their rows and are ordered by ``key``; nothing is summed or
    cut.  The result is frozen in that order, ready to be written.
    """
    frozen = sorted_and_frozen(df, [F.col(amount).desc(), F.col(key).asc()], partitions)
    return number_rows(frozen, name)


def total_order_sort(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Records with a state, in one global order K, with their ``position``."""
    frozen = sorted_and_frozen(has_state(df).select(*DONATION_COLUMNS),
                               state_city_total_order(), partitions)
    ranked = number_rows(frozen, "position")
    return ranked.select("position", *DONATION_COLUMNS)


def _sorted_outputs(df: DataFrame, output: Column, name: str,
                    partitions: int | None) -> DataFrame:
    labelled = has_state(df).select(output.alias(name), *DONATION_COLUMNS)
    order = [F.col(name).asc()] + state_city_total_order()
    frozen = sorted_and_frozen(labelled, order, partitions)
    return number_rows(frozen, "position", group=name)


def sorted_runs(df: DataFrame, n: int = 3, partitions: int | None = None) -> DataFrame:
    """Split records with a state into ``n`` runs, each sorted by K.

    Which run a record joins is left open, so rows are spread by a hash of
    the whole record and its row id: runs come out even in size whatever
    the key skew, even when many rows are copies of one record, and a state
    may span runs.  The assignment is frozen with the sort, so it is the
    same for every read of the result.  ``position`` is the place within
    the run.
    """
    run = F.pmod(F.xxhash64(*DONATION_COLUMNS, F.monotonically_increasing_id()),
                 F.lit(n)).cast("int")
    out = _sorted_outputs(df, run, "run", partitions)
    return out.select("run", "position", *DONATION_COLUMNS)


def partitioned_sort(df: DataFrame, n: int = 3, partitions: int | None = None) -> DataFrame:
    """Split records with a state into ``n`` outputs by the JVM string hash of the
    state as written, each sorted by K; every state lies wholly in one output.

    The outputs are cut from one range-partitioned sort on (bucket, K), so a
    bucket holding a very large state is still sorted by many tasks.
    """
    out = _sorted_outputs(df, hash_bucket("donor_state", n), "bucket", partitions)
    return out.select("bucket", "position", *DONATION_COLUMNS)


def grouped_sort_parts(df: DataFrame, n: int = 3,
                       partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The ``partitioned_sort`` rows in output order, and the same rows with
    ``state_position`` added (no longer in output order).

    Rows of one exact state are ordered by lower-cased city then total
    descending, which is K restricted to that state, so ``state_position``
    counts along the frozen output order.  ``CA`` and ``Ca`` may share a
    bucket and interleave, so a state's rows need not be contiguous.
    """
    ordered = _sorted_outputs(df, hash_bucket("donor_state", n), "bucket", partitions)
    numbered = number_rows_within(ordered, "donor_state", "state_position")
    out_cols = ["bucket", "position", *DONATION_COLUMNS]
    return (
        ordered.select(*out_cols),
        numbered.select("bucket", "position", "state_position", *DONATION_COLUMNS),
    )


def grouped_sort(df: DataFrame, n: int = 3, partitions: int | None = None) -> DataFrame:
    """``partitioned_sort`` plus ``state_position``: the place of a row within its
    exact state, ordered by lower-cased city then total descending."""
    return grouped_sort_parts(df, n, partitions)[1]


def city_ranking_by_state(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Non-teacher giving per (state as written, upper-cased city), ranked within
    each state, largest first: ``[state, position, city, total]``.

    Totals are partial aggregates; the ranking numbers the totals along one
    range-partitioned sort on (state, total descending, city), so a state
    with very many cities is spread over many tasks.
    """
    totals = (
        has_state(non_teacher_with_city(df))
        .groupBy(F.col("donor_state").alias("state"), F.upper("donor_city").alias("city"))
        .agg(F.sum("total").alias("total"))
    )
    order = [F.col("state").asc(), F.col("total").desc(), F.col("city").asc()]
    frozen = sorted_and_frozen(totals, order, partitions)
    ranked = number_rows_within(frozen, "state", "position")
    return ranked.select("state", "position", "city", "total")


def top_k_distinct(df: DataFrame, by: str, k: int = 5) -> DataFrame:
    """One record for each of the ``k`` largest distinct values of ``by``, smallest first.

    Equal values collapse to one row, so this is not the ``k`` largest rows.
    The ``k`` values are found first from the ``by`` column alone (partial
    distinct per task, then a bounded top-k) and brought to the driver: at
    most ``k`` values.  They then filter the records as an ``IN`` list, which
    reaches the Parquet scan, so row groups whose min/max cannot hold one of
    these extreme values are skipped.  Of each value's records the one with
    the greatest donation id (then the greatest other fields) is kept.
    ``position`` 1 is the smallest value.  Null values are ignored.
    """
    top_values = [
        row[0]
        for row in df.where(F.col(by).isNotNull())
        .select(by)
        .distinct()
        .orderBy(F.col(by).desc())
        .limit(k)
        .collect()
    ]
    chosen = df.where(F.col(by).isin(top_values)) if top_values else df.limit(0)
    rest = [c for c in DONATION_COLUMNS if c != by]
    picked = chosen.groupBy(by).agg(F.max(F.struct(*rest)).alias("_r"))
    # At most k rows remain, so a window over all of them is bounded.
    position = F.row_number().over(Window.orderBy(F.col(by).asc()))
    return picked.select(
        position.cast("int").alias("position"),
        *[F.col(by) if c == by else F.col(f"_r.{c}").alias(c) for c in DONATION_COLUMNS],
    )
