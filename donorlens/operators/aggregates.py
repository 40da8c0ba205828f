"""Grouped aggregates over donation records and stored mean summaries.

Sums, counts, means and standard deviations are declarative aggregates: each
task folds its rows before the shuffle, so a city or state holding a large
share of the rows costs one partial row per task.  The exact median first
counts rows per (state, total) and then numbers the distinct pairs along a
range-partitioned sort, so no task holds a whole state.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from donorlens.functions.states import NULL_OR_EMPTY, UNKNOWN, state_bucket
from donorlens.operators.filters import has_state, non_teacher_with_city, project_measure
from donorlens.operators.positions import running_sum_within, sorted_and_frozen
from donorlens.schema import DONATION_COLUMNS


def upper_city() -> Column:
    """The donor city upper-cased by full Unicode case mapping, not trimmed."""
    return F.upper(F.col("donor_city"))


def sum_by_city(df: DataFrame) -> DataFrame:
    """Total non-teacher giving per upper-cased city: ``[city, total decimal(28,2)]``.

    Cities with one name in different states merge; every row counts.
    """
    return (
        project_measure(non_teacher_with_city(df), {"city": upper_city()})
        .groupBy("city")
        .agg(F.sum("total").alias("total"))
    )


def _mean(total: str = "total") -> Column:
    return (F.sum(total).cast("double") / F.count(F.lit(1))).alias("average")


def avg_by_state(df: DataFrame) -> DataFrame:
    """Mean total and row count per state as written: ``[state, average, count]``."""
    return (
        project_measure(has_state(df), {"state": "donor_state"})
        .groupBy("state")
        .agg(_mean(), F.count(F.lit(1)).alias("count"))
    )


def avg_by_state_city(df: DataFrame) -> DataFrame:
    """Mean total and count per (state, upper-cased city) as mergeable summaries.

    A null city counts as empty, and empty is a group of its own.
    """
    city = F.upper(F.coalesce(F.col("donor_city"), F.lit("")))
    return (
        has_state(df)
        .groupBy(F.col("donor_state").alias("state"), city.alias("city"))
        .agg(_mean(), F.count(F.lit(1)).alias("count"))
    )


def merge_averages(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``(average, count)`` summaries per ``keys``, weighted by count.

    Merging is associative, so any split of the summaries merged in any order
    gives the same mean and count.
    """
    return partials.groupBy(*keys).agg(
        (F.sum(F.col("average") * F.col("count")) / F.sum("count")).alias("average"),
        F.sum(F.col("count").cast("long")).alias("count"),
    )


def stddev_by_state(df: DataFrame) -> DataFrame:
    """Population standard deviation of totals per state; a one-row state gives 0."""
    return (
        has_state(df)
        .groupBy(F.col("donor_state").alias("state"))
        .agg(F.stddev_pop(F.col("total").cast("double")).alias("std_dev"))
    )


def _distribution(df: DataFrame, key: str, value: str) -> DataFrame:
    """Count, mean, exact median and population standard deviation of ``value`` per ``key``.

    Rows are first counted per (key, value) inside each task, so repeats fold
    before the shuffle.  The distinct (key, value) pairs are then sorted by
    Spark's range-partitioned sort and numbered with running counts along
    that order (``running_sum_within``): a key holding a third of all rows is
    spread over many sort partitions, and no task holds a whole key.  The
    middle rank (or the two middle ranks of an even count) picks the median;
    the deviation is the two-pass form sqrt(sum(c * (x - mean)^2) / n),
    accurate for large means.  The final per-key fold is a partial
    aggregate.  ``key`` must not be null; null values are ignored.
    """
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(key, value)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    frozen = sorted_and_frozen(hist, [F.col(key).asc(), F.col(value).asc()])
    ranked = running_sum_within(
        frozen, key, "_cum", weight="_c", group_sums={"_sum": F.col(value) * F.col("_c")}
    )
    n = F.col("_cum_total")
    lo = F.floor((n + 1) / 2)
    hi = F.floor(n / 2) + 1
    starts = F.col("_cum") - F.col("_c")
    holds_lo = (starts < lo) & (lo <= F.col("_cum"))
    holds_hi = (starts < hi) & (hi <= F.col("_cum"))
    mean = F.col("_sum").cast("double") / n
    sq_dev = F.col("_c") * F.pow(F.col(value).cast("double") - mean, 2)
    return ranked.groupBy(key).agg(
        F.first(n).alias("count"),
        F.first(mean).alias("average"),
        ((F.max(F.when(holds_lo, F.col(value))) + F.max(F.when(holds_hi, F.col(value)))) / 2)
        .cast("double")
        .alias("median"),
        F.sqrt(F.sum(sq_dev) / F.first(n)).alias("std_dev"),
    )


def _state_totals(df: DataFrame) -> DataFrame:
    return has_state(df).select(F.col("donor_state").alias("state"), "total")


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """Exact median of ``value`` per ``key``: ``[key, median double]``.

    An even count gives the mean of the two middle values.
    """
    return _distribution(df, key, value).select(key, "median")


def median_by_state(df: DataFrame) -> DataFrame:
    """Exact median total per state as written: ``[state, median]``."""
    return exact_median(_state_totals(df), "state", "total")


def median_stddev_by_state(df: DataFrame) -> DataFrame:
    """Exact median and population standard deviation per state, one row each."""
    return _distribution(_state_totals(df), "state", "total").select("state", "median", "std_dev")


def state_total_summary(df: DataFrame) -> DataFrame:
    """Per state: count, mean, exact median and population standard deviation."""
    return _distribution(_state_totals(df), "state", "total").select(
        "state", "count", "average", "median", "std_dev"
    )


def approx_median_by_state(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median total per state with an exact count.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so a
    group of any size costs a bounded buffer; its rank error is at most
    ``1 / accuracy`` of the group's count, and the value is a total of the
    group.
    """
    return (
        has_state(df)
        .groupBy(F.col("donor_state").alias("state"))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.percentile_approx("total", 0.5, accuracy).cast("double").alias("approx_median"),
        )
    )


def with_state_bucket(df: DataFrame, known_codes: Iterable[str]) -> DataFrame:
    """The records plus ``state_bucket``: a listed code, `unknown` or `Null or Empty`."""
    return df.select("*", state_bucket("donor_state", known_codes).alias("state_bucket"))


def count_by_state_bucket(df: DataFrame, known_codes: Iterable[str]) -> DataFrame:
    """Rows per state bucket; empty buckets are absent and the counts sum to the rows."""
    return (
        df.select(state_bucket("donor_state", known_codes).alias("state_bucket"))
        .groupBy("state_bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def observe_state_buckets(df: DataFrame, known_codes: Iterable[str],
                          group: str = "State") -> tuple[DataFrame, Observation, list[str]]:
    """Attach per-bucket row counts to a pass over ``df`` as named metrics.

    The counts are gathered while the returned DataFrame is consumed (by a
    write, for instance), with no extra read and no shuffle.  They are in the
    Observation once an action has finished.  The bucket is computed once
    per row and each metric only compares it with its name.  Returns the
    observed DataFrame (with the columns of ``df``), the Observation and the
    metric names.
    """
    codes = sorted(set(known_codes))
    names = codes + [UNKNOWN, NULL_OR_EMPTY]
    observation = Observation(group)
    labelled = df.select("*", state_bucket("donor_state", codes).alias("_state_bucket"))
    metrics = [F.count_if(F.col("_state_bucket") == F.lit(name)).alias(name) for name in names]
    observed = labelled.observe(observation, *metrics).drop("_state_bucket")
    return observed, observation, names


def project_giving_summary(df: DataFrame) -> DataFrame:
    """Per project: gifts, their exact total, smallest and largest total, and mean.

    A few projects draw a large share of all gifts; every measure here is a
    partial aggregate, so a hot project costs one partial row per task.
    """
    return df.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("donations"),
        F.sum("total").alias("total"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        _mean(),
    )


def state_min_max_count(df: DataFrame) -> DataFrame:
    """Per state as written: smallest and largest total and the number of gifts."""
    return (
        has_state(df)
        .groupBy(F.col("donor_state").alias("state"))
        .agg(
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
            F.count(F.lit(1)).alias("count"),
        )
    )


def distinct_cities_by_state(df: DataFrame) -> DataFrame:
    """Per state as written: how many distinct upper-cased, non-empty cities gave.

    Distinct (state, city) pairs are found first (folded inside each task),
    then counted per state, so a state with many gifts never meets in one
    task; only its distinct cities do, one row each, pre-counted per task.
    """
    city = F.upper(F.col("donor_city"))
    pairs = (
        has_state(df)
        .where(F.col("donor_city").isNotNull() & (F.col("donor_city") != ""))
        .select(F.col("donor_state").alias("state"), city.alias("city"))
        .distinct()
    )
    return pairs.groupBy("state").agg(F.count(F.lit(1)).alias("cities"))


def duplicate_id_report(df: DataFrame) -> DataFrame:
    """Donation ids held by two or more rows, with ``records`` and distinct ``versions``.

    Identical rows are folded first (grouping treats null as a value), then
    each id's versions and records are counted; both steps pre-aggregate in
    every task, so an id or row repeated a huge number of times stays cheap.
    """
    versions = df.groupBy(*DONATION_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("donation_id")
        .agg(
            F.sum("_copies").alias("records"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("records") >= 2)
    )
