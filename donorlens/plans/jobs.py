"""End-to-end jobs: load export lines, aggregate, rank and write reports.

Each job is a function over DataFrames plus output folders.  Output folders
must not exist yet; every writer refuses an existing one.  Jobs return the
result as a DataFrame; where the result was frozen in sorted order for
writing, the returned DataFrame reads that frozen copy, so no work repeats.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.states import NULL_OR_EMPTY, UNKNOWN
from donorlens.operators.aggregates import (
    avg_by_state,
    count_by_state_bucket,
    median_stddev_by_state,
    observe_state_buckets,
    state_total_summary,
    sum_by_city,
)
from donorlens.operators.filters import random_sample
from donorlens.operators.ordering import (
    grouped_sort_parts,
    partitioned_sort,
    rank_descending,
    sorted_runs,
    top_k_distinct,
    total_order_sort,
)
from donorlens.schema import DONATION_COLUMNS
from donorlens.sources.csv_lines import parse_export_lines
from donorlens.sources.kv_text import parse_kv_lines
from donorlens.sources.reports import write_text_report
from donorlens.sources.store import read_store, write_store

log = logging.getLogger(__name__)


@dataclass
class LoadCounts:
    """Line counts of a CSV load: all lines read, and the rejected ones."""

    processed: int
    errors: int
    state_buckets: dict[str, int] = field(default_factory=dict)


def _report_counts(spark: SparkSession, counts: LoadCounts, store_dir: str) -> None:
    row = spark.createDataFrame([(counts.processed, counts.errors)], "processed bigint, errors bigint")
    row.coalesce(1).write.mode("errorifexists").parquet(f"{store_dir.rstrip('/')}-counts")


def read_load_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The counts of the load that made a store, ``[processed, errors]``, kept beside it."""
    return spark.read.parquet(f"{store_dir.rstrip('/')}-counts")


def load_csv_lines(lines: DataFrame, store_dir: str, line_col: str = "line") -> LoadCounts:
    """Load export lines into a new typed store folder and count lines on the way.

    The counts are observed during the single write pass, with no second
    read of the lines.  The observed step sits in the write's final stage
    (there is no shuffle after it), whose metrics Spark takes from
    successful task attempts only, so retried tasks do not count twice.
    """
    parsed = parse_export_lines(lines.select(line_col), line_col)
    observation = Observation("load")
    observed = parsed.observe(
        observation,
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~F.col("accepted")).alias("errors"),
    )
    write_store(observed.where(F.col("accepted")), store_dir)
    metrics = observation.get
    counts = LoadCounts(int(metrics["processed"]), int(metrics["errors"]))
    _report_counts(lines.sparkSession, counts, store_dir)
    log.info("loaded %s: %d lines processed, %d errors", store_dir, counts.processed, counts.errors)
    return counts


def load_with_state_counters(lines: DataFrame, known_codes: list[str], store_dir: str,
                             line_col: str = "line") -> tuple[LoadCounts, DataFrame]:
    """Load export lines into a store and count accepted rows per state bucket
    in the same pass.

    Returns the counts and a DataFrame ``[state_bucket, count]`` of the
    non-empty buckets, built from the observed metrics.
    """
    parsed = parse_export_lines(lines.select(line_col), line_col)
    totals = Observation("load")
    observed = parsed.observe(
        totals,
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~F.col("accepted")).alias("errors"),
    )
    accepted = observed.where(F.col("accepted")).select(*DONATION_COLUMNS)
    counted, buckets, names = observe_state_buckets(accepted, known_codes)
    write_store(counted, store_dir)
    line_metrics = totals.get
    bucket_metrics = buckets.get
    counts = {name: int(bucket_metrics[name]) for name in names if bucket_metrics[name]}
    result = LoadCounts(int(line_metrics["processed"]), int(line_metrics["errors"]), counts)
    _report_counts(lines.sparkSession, result, store_dir)
    log.info("loaded %s: %d lines processed, %d errors, state buckets %s",
             store_dir, result.processed, result.errors, counts)
    spark = lines.sparkSession
    rows = sorted(counts.items())
    return result, spark.createDataFrame(rows, "state_bucket string, count bigint")


def state_bucket_metrics(records: DataFrame, known_codes: list[str]) -> DataFrame:
    """Count rows per state bucket, ``[state_bucket, count]``, and report the counts as
    named metrics of group ``State``.

    Rows are grouped first, so the metrics only see one row per bucket.
    """
    counts = count_by_state_bucket(records, known_codes)
    names = [*sorted(set(known_codes)), UNKNOWN, NULL_OR_EMPTY]
    metrics = [F.max(F.when(F.col("state_bucket") == name, F.col("count"))).alias(name) for name in names]
    observation = Observation("State")
    counts.observe(observation, *metrics).write.format("noop").mode("overwrite").save()
    found = observation.get
    rows = sorted((name, int(found[name])) for name in names if found[name])
    return records.sparkSession.createDataFrame(rows, "state_bucket string, count bigint")


def city_giving_totals(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Non-teacher giving per upper-cased city; optionally written as ``CITY<TAB>total``."""
    totals = sum_by_city(records)
    if out_dir is None:
        return totals
    frozen = totals.checkpoint(eager=True)
    write_text_report(frozen, out_dir, "sum")
    return frozen


def city_giving_ranking(records: DataFrame, out_dir: str | None = None,
                        totals_dir: str | None = None) -> DataFrame:
    """Cities ranked by non-teacher giving, largest first: ``[position, total, city]``.

    With ``totals_dir`` the per-city report is written first; with
    ``out_dir`` the ranked ``total<TAB>CITY`` lines are written in rank order.
    """
    ranked = rank_descending(sum_by_city(records), "total", "city")
    # Both reports are cut from the one frozen ranking: the store is
    # aggregated once.
    if totals_dir is not None:
        write_text_report(ranked, totals_dir, "sum")
    if out_dir is not None:
        write_text_report(ranked, out_dir, "ranked")
    return ranked.select("position", "total", "city")


def city_totals_ranked(kv_lines: DataFrame, out_dir: str | None = None,
                       line_col: str = "line") -> DataFrame:
    """Key/number lines ordered by number, largest first: ``[position, amount, key]``."""
    parsed = parse_kv_lines(kv_lines.select(line_col), line_col).select("key", "amount")
    ranked = rank_descending(parsed, "amount", "key")
    if out_dir is not None:
        write_text_report(ranked, out_dir, "ranked_kv")
    return ranked.select("position", "amount", "key")


def csv_to_city_ranking(lines: DataFrame, store_dir: str, totals_dir: str,
                        ranked_dir: str) -> tuple[LoadCounts, DataFrame]:
    """Export lines to ranked city report: load the store, write per-city totals
    and the ranked report, and return the counts and the ranking."""
    counts = load_csv_lines(lines, store_dir)
    store = read_store(lines.sparkSession, store_dir)
    ranking = city_giving_ranking(store, out_dir=ranked_dir, totals_dir=totals_dir)
    return counts, ranking


def csv_state_summary(lines: DataFrame, store_dir: str) -> tuple[LoadCounts, DataFrame]:
    """Export lines to per-state count, mean, exact median and standard deviation."""
    counts = load_csv_lines(lines, store_dir)
    store = read_store(lines.sparkSession, store_dir)
    return counts, state_total_summary(store)


def state_average_report(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Mean total and count per state; optionally written as ``state<TAB>average:A,count:N``."""
    result = avg_by_state(records)
    if out_dir is None:
        return result
    frozen = result.checkpoint(eager=True)
    write_text_report(frozen, out_dir, "average")
    return frozen


def state_spread_report(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Median and standard deviation per state; optionally written as
    ``state<TAB>median:M,stdDev:S``."""
    result = median_stddev_by_state(records)
    if out_dir is None:
        return result
    frozen = result.checkpoint(eager=True)
    write_text_report(frozen, out_dir, "spread")
    return frozen


def sample_listing(records: DataFrame, percent: float, out_dir: str | None = None,
                   seed: int | None = None) -> DataFrame:
    """A Bernoulli sample of the records; optionally written as listing lines."""
    sample = random_sample(records, percent, seed)
    if out_dir is None:
        return sample
    frozen = sample.checkpoint(eager=True)
    write_text_report(frozen, out_dir, "records")
    return frozen


def top_five_listing(records: DataFrame, by: str = "dollar_amount",
                     out_dir: str | None = None, k: int = 5) -> DataFrame:
    """The records of the ``k`` largest distinct values of ``by``, smallest first;
    optionally written as listing lines in that order."""
    top = top_k_distinct(records, by, k)
    if out_dir is None:
        return top
    frozen = top.coalesce(1).sortWithinPartitions("position").checkpoint(eager=True)
    write_text_report(frozen, out_dir, "records")
    return frozen


def sorted_report(records: DataFrame, out_dir: str | None = None) -> DataFrame:
    """All records with a state in one global order; optionally written as
    ``[state:S, city:C, total:T]<TAB>listing`` lines in ordered part files."""
    result = total_order_sort(records)
    if out_dir is not None:
        write_text_report(result, out_dir, "sorted")
    return result


def sorted_runs_report(records: DataFrame, out_dir: str | None = None, n: int = 3) -> DataFrame:
    """Records with a state split into ``n`` sorted runs, written one output per run."""
    result = sorted_runs(records, n)
    if out_dir is not None:
        write_text_report(result, out_dir, "sorted", partition_by="run")
    return result


def partitioned_sort_report(records: DataFrame, out_dir: str | None = None, n: int = 3) -> DataFrame:
    """Records with a state hash-split by state into ``n`` sorted outputs."""
    result = partitioned_sort(records, n)
    if out_dir is not None:
        write_text_report(result, out_dir, "sorted", partition_by="bucket")
    return result


def grouped_sort_report(records: DataFrame, out_dir: str | None = None, n: int = 3) -> DataFrame:
    """``partitioned_sort_report`` with each state's place numbered."""
    ordered, numbered = grouped_sort_parts(records, n)
    if out_dir is not None:
        write_text_report(ordered, out_dir, "sorted", partition_by="bucket")
    return numbered
