"""Ready-to-run jobs over a folder of tables: each takes ``(spark, tables_dir)``.

``tables_dir`` holds one Parquet table per name (``donation_records``,
``donation_csv_lines``, ``city_total_lines``, ``average_partials``,
``state_codes``).  Jobs that write reports or stores write them into new
folders under the session's shared checkpoint folder and return the result
as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.functions.states import listed_codes
from donorlens.operators import aggregates as agg
from donorlens.operators import filters, ordering
from donorlens.plans import jobs
from donorlens.schema import DONATION_COLUMNS, read_table
from donorlens.session import fresh_folder
from donorlens.sources import csv_lines, store
from donorlens.sources.kv_text import parse_kv_lines
from donorlens.sources.reports import record_lines, write_text_report

# Default sampling parameters: half a percent, as the sampling job has
# always been run, and a fixed seed for the repeatable keyed sample.
SAMPLE_PERCENT = 0.5
KEYED_SAMPLE_PERCENT = 0.5
KEYED_SAMPLE_SEED = "donations"


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "donation_records").select(*DONATION_COLUMNS)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "donation_csv_lines")


def _codes(spark: SparkSession, tables_dir: str, column: str = "in_default_list") -> list[str]:
    return listed_codes(read_table(spark, tables_dir, "state_codes"), column)


# Records and state validation

def run_state_bucket_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record with its state bucket under the job's default code list."""
    return agg.with_state_bucket(_records(spark, tables_dir), _codes(spark, tables_dir))


def run_state_bucket_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per state bucket, gathered as named metrics of group ``State``."""
    return jobs.state_bucket_metrics(_records(spark, tables_dir), _codes(spark, tables_dir))


def run_state_bucket_counts_corrected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per state bucket under the corrected list (50 states and DC)."""
    codes = _codes(spark, tables_dir, "in_corrected_list")
    return agg.count_by_state_bucket(_records(spark, tables_dir), codes)


def run_donation_random_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A Bernoulli sample of the records, written as listing lines."""
    return jobs.sample_listing(_records(spark, tables_dir), SAMPLE_PERCENT,
                               fresh_folder(spark, "random-sample"))


def run_donation_keyed_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repeatable keyed sample of the records."""
    return filters.keyed_sample(_records(spark, tables_dir), KEYED_SAMPLE_PERCENT,
                                KEYED_SAMPLE_SEED)


def run_sample_state_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total and count per state over the keyed sample."""
    sample = filters.keyed_sample(_records(spark, tables_dir), KEYED_SAMPLE_PERCENT,
                                  KEYED_SAMPLE_SEED)
    return agg.avg_by_state(sample).select("state", "average", "count")


def run_top_five_distinct_dollar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the five largest distinct gift amounts, written as listing lines."""
    return jobs.top_five_listing(_records(spark, tables_dir), "dollar_amount",
                                 fresh_folder(spark, "top-five-dollar"))


def run_top_five_distinct_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the five largest distinct totals."""
    return jobs.top_five_listing(_records(spark, tables_dir), "total")


def run_duplicate_donation_id_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Donation ids stored more than once, with records and distinct versions."""
    return agg.duplicate_id_report(_records(spark, tables_dir))


# City totals and rankings

def run_city_giving_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-teacher giving per upper-cased city, written as ``CITY<TAB>total``."""
    return jobs.city_giving_totals(_records(spark, tables_dir),
                                   fresh_folder(spark, "city-totals"))


def run_city_giving_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by non-teacher giving, written as ``total<TAB>CITY`` in order."""
    return jobs.city_giving_ranking(_records(spark, tables_dir),
                                    out_dir=fresh_folder(spark, "city-ranking"))


def run_city_total_text_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/number text lines parsed into typed (key, amount) rows."""
    lines = read_table(spark, tables_dir, "city_total_lines")
    return parse_kv_lines(lines).select("line_id", "key", "amount")


def run_city_totals_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Key/number lines ordered by number, written as ``amount<TAB>key``."""
    lines = read_table(spark, tables_dir, "city_total_lines")
    return jobs.city_totals_ranked(lines, fresh_folder(spark, "ranked-lines"))


def run_csv_to_city_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines loaded, summed per city and ranked, with every report written."""
    _, ranking = jobs.csv_to_city_ranking(
        _lines(spark, tables_dir),
        fresh_folder(spark, "store"),
        fresh_folder(spark, "city-totals"),
        fresh_folder(spark, "city-ranking"),
    )
    return ranking


# CSV load

def run_donation_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines loaded into a new typed store, read back from the store."""
    store_dir = fresh_folder(spark, "store")
    jobs.load_csv_lines(_lines(spark, tables_dir), store_dir)
    return store.read_store(spark, store_dir)


def run_donation_csv_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read and lines rejected by the CSV load."""
    return csv_lines.load_audit(_lines(spark, tables_dir))


def run_rejected_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected export line with its file and reason."""
    return csv_lines.rejected_lines(_lines(spark, tables_dir))


def run_export_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, accepted and rejected per export file."""
    return csv_lines.export_file_audit(_lines(spark, tables_dir))


def run_load_with_state_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines loaded into a store, with accepted rows counted per state bucket."""
    _, counts = jobs.load_with_state_counters(
        _lines(spark, tables_dir), _codes(spark, tables_dir), fresh_folder(spark, "store")
    )
    return counts


def run_csv_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export lines loaded into a store, then summarized per state."""
    _, summary = jobs.csv_state_summary(_lines(spark, tables_dir), fresh_folder(spark, "store"))
    return summary


# Store

def run_donation_store_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records written to a new store folder and read back."""
    store_dir = fresh_folder(spark, "store")
    store.write_store(_records(spark, tables_dir), store_dir)
    return store.read_store(spark, store_dir)


def run_donation_store_keyed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records exported as pairs of id and JSON text, and read back."""
    export_dir = fresh_folder(spark, "keyed-export")
    store.write_keyed_export(_records(spark, tables_dir), export_dir)
    return store.read_keyed_export(spark, export_dir)


def run_donation_store_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data file of the record store: name, size, records and schema."""
    return store.store_profile(spark, f"{tables_dir.rstrip('/')}/donation_records.parquet")


def run_donation_record_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record rendered as a listing line, written as text."""
    records = _records(spark, tables_dir)
    write_text_report(records, fresh_folder(spark, "listing"), "records")
    return record_lines(records)


# Sorted outputs

def run_state_city_total_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a state in one global order, written as sorted lines."""
    return jobs.sorted_report(_records(spark, tables_dir), fresh_folder(spark, "sorted"))


def run_three_sorted_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a state in three sorted runs, written one folder per run."""
    return jobs.sorted_runs_report(_records(spark, tables_dir), fresh_folder(spark, "runs"))


def run_state_partitioned_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with a state hash-split by state into three sorted outputs."""
    return jobs.partitioned_sort_report(_records(spark, tables_dir),
                                        fresh_folder(spark, "partitioned"))


def run_state_grouped_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The partitioned sort with each exact state's place numbered."""
    return jobs.grouped_sort_report(_records(spark, tables_dir), fresh_folder(spark, "grouped"))


# Per-state statistics

def run_state_average_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total and count per state, written as ``state<TAB>average:A,count:N``."""
    return jobs.state_average_report(_records(spark, tables_dir),
                                     fresh_folder(spark, "state-averages"))


def run_state_median_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median total per state."""
    return agg.median_by_state(_records(spark, tables_dir))


def run_state_stddev_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population standard deviation of totals per state."""
    return agg.stddev_by_state(_records(spark, tables_dir))


def run_state_median_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median and standard deviation per state, written as ``median:M,stdDev:S``."""
    return jobs.state_spread_report(_records(spark, tables_dir),
                                    fresh_folder(spark, "state-spread"))


def run_state_total_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, exact median and standard deviation per state."""
    return agg.state_total_summary(_records(spark, tables_dir))


def run_state_city_average_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean total and count per (state, upper-cased city) as mergeable summaries."""
    return agg.avg_by_state_city(_records(spark, tables_dir))


def run_state_average_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-city mean summaries rolled up per state."""
    partials = read_table(spark, tables_dir, "average_partials")
    return agg.merge_averages(partials, ["state"])


def run_city_average_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored mean summaries merged per (state, city) across load batches."""
    partials = read_table(spark, tables_dir, "average_partials")
    return agg.merge_averages(partials, ["state", "city"])


def run_state_approx_median_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median total per state, with the exact count."""
    return agg.approx_median_by_state(_records(spark, tables_dir))


# Further summaries of the store

def run_project_giving_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: gifts, exact total, smallest and largest total, and mean."""
    return agg.project_giving_summary(_records(spark, tables_dir))


def run_state_min_max_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: smallest and largest total and the number of gifts."""
    return agg.state_min_max_count(_records(spark, tables_dir))


def run_distinct_cities_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: the number of distinct upper-cased cities that gave."""
    return agg.distinct_cities_by_state(_records(spark, tables_dir))


def run_city_giving_ranking_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities ranked by non-teacher giving within each state, largest first."""
    return ordering.city_ranking_by_state(_records(spark, tables_dir))


def run_state_bucket_counts_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows per state bucket in each export file."""
    return csv_lines.state_buckets_by_file(_lines(spark, tables_dir), _codes(spark, tables_dir))


# DuckDB statements that state what the jobs above return, over views named
# after the tables.  DuckDB upper-cases "ß" to "ẞ" where Spark (and the
# city grouping) use the full mapping "SS", so the statements spell that out.

_RECORD_COLUMNS_SQL = ", ".join(DONATION_COLUMNS)

_CITY_SQL = "upper(replace(donor_city, 'ß', 'ss'))"

_NON_TEACHER_WITH_CITY_SQL = (
    "donate_by_teacher IS DISTINCT FROM 't' AND donor_city IS NOT NULL AND donor_city <> ''"
)


def _bucket_sql(list_column: str) -> str:
    return f"""CASE WHEN donor_state IN (SELECT code FROM state_codes WHERE {list_column})
              THEN donor_state
              WHEN donor_state IS NOT NULL AND donor_state <> '' THEN 'unknown'
              ELSE 'Null or Empty' END"""


STATE_BUCKET_LABELS_SQL = f"""
SELECT {_RECORD_COLUMNS_SQL}, {_bucket_sql('in_default_list')} AS state_bucket
FROM donation_records
"""

STATE_BUCKET_COUNTS_SQL = f"""
SELECT {_bucket_sql('in_default_list')} AS state_bucket, count(*)::BIGINT AS count
FROM donation_records GROUP BY 1
"""

STATE_BUCKET_COUNTS_CORRECTED_SQL = f"""
SELECT {_bucket_sql('in_corrected_list')} AS state_bucket, count(*)::BIGINT AS count
FROM donation_records GROUP BY 1
"""


def _keyed_sample_sql(percent: float, seed: str) -> str:
    threshold = percent / 100.0 * 4294967296
    return f"""
SELECT {_RECORD_COLUMNS_SQL} FROM donation_records
WHERE ('0x' || substr(md5('{seed}:' || donation_id), 1, 8))::BIGINT < {threshold!r}
"""


DONATION_KEYED_SAMPLE_SQL = _keyed_sample_sql(KEYED_SAMPLE_PERCENT, KEYED_SAMPLE_SEED)

SAMPLE_STATE_AVERAGES_SQL = f"""
SELECT donor_state AS state, sum(total)::DOUBLE / count(*) AS average, count(*)::BIGINT AS count
FROM ({DONATION_KEYED_SAMPLE_SQL}) s
WHERE donor_state IS NOT NULL AND donor_state <> ''
GROUP BY donor_state
"""


def _top_five_distinct_sql(by: str) -> str:
    rest = [c for c in DONATION_COLUMNS if c != by]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest)
    return f"""
WITH top_values AS (
  SELECT DISTINCT {by} FROM donation_records ORDER BY {by} DESC LIMIT 5
), picked AS (
  SELECT r.*, row_number() OVER (PARTITION BY r.{by} ORDER BY {order}) AS pick
  FROM donation_records r JOIN top_values t ON r.{by} = t.{by}
)
SELECT CAST(row_number() OVER (ORDER BY {by}) AS INTEGER) AS position, {_RECORD_COLUMNS_SQL}
FROM picked WHERE pick = 1
"""


TOP_FIVE_DISTINCT_DOLLAR_SQL = _top_five_distinct_sql("dollar_amount")
TOP_FIVE_DISTINCT_TOTALS_SQL = _top_five_distinct_sql("total")

DUPLICATE_DONATION_ID_REPORT_SQL = f"""
WITH versions AS (
  SELECT {_RECORD_COLUMNS_SQL}, count(*) AS copies FROM donation_records GROUP BY ALL
)
SELECT donation_id, sum(copies)::BIGINT AS records, count(*)::BIGINT AS versions
FROM versions GROUP BY donation_id HAVING sum(copies) >= 2
"""

CITY_GIVING_TOTALS_SQL = f"""
SELECT {_CITY_SQL} AS city, CAST(sum(total) AS DECIMAL(28,2)) AS total
FROM donation_records WHERE {_NON_TEACHER_WITH_CITY_SQL}
GROUP BY 1
"""

CITY_GIVING_RANKING_SQL = f"""
SELECT row_number() OVER (ORDER BY total DESC, city ASC) AS position, total, city
FROM ({CITY_GIVING_TOTALS_SQL}) t
"""

CITY_TOTALS_RANKED_SQL = """
WITH parsed AS (
  SELECT substr(line, 1, strpos(line, chr(9)) - 1) AS key,
         CAST(substr(line, strpos(line, chr(9)) + 1) AS DECIMAL(18,2)) AS amount
  FROM city_total_lines
)
SELECT row_number() OVER (ORDER BY amount DESC, key ASC) AS position, amount, key FROM parsed
"""

CSV_TO_CITY_RANKING_SQL = f"""
WITH donation_records AS ({csv_lines.ACCEPTED_ROWS_SQL}), totals AS ({CITY_GIVING_TOTALS_SQL})
SELECT row_number() OVER (ORDER BY total DESC, city ASC) AS position, total, city FROM totals
"""

LOAD_WITH_STATE_COUNTERS_SQL = f"""
WITH donation_records AS ({csv_lines.ACCEPTED_ROWS_SQL})
SELECT {_bucket_sql('in_default_list')} AS state_bucket, count(*)::BIGINT AS count
FROM donation_records GROUP BY 1
"""

DONATION_STORE_ROUNDTRIP_SQL = f"SELECT {_RECORD_COLUMNS_SQL} FROM donation_records"

_STATE_FILTER_SQL = "donor_state IS NOT NULL AND donor_state <> ''"

STATE_AVERAGE_TOTALS_SQL = f"""
SELECT donor_state AS state, sum(total)::DOUBLE / count(*) AS average, count(*)::BIGINT AS count
FROM donation_records WHERE {_STATE_FILTER_SQL} GROUP BY donor_state
"""

STATE_MEDIAN_TOTALS_SQL = f"""
SELECT donor_state AS state, median(total::DOUBLE) AS median
FROM donation_records WHERE {_STATE_FILTER_SQL} GROUP BY donor_state
"""

STATE_STDDEV_TOTALS_SQL = f"""
SELECT donor_state AS state, stddev_pop(total::DOUBLE) AS std_dev
FROM donation_records WHERE {_STATE_FILTER_SQL} GROUP BY donor_state
"""

STATE_MEDIAN_STDDEV_SQL = f"""
SELECT donor_state AS state, median(total::DOUBLE) AS median, stddev_pop(total::DOUBLE) AS std_dev
FROM donation_records WHERE {_STATE_FILTER_SQL} GROUP BY donor_state
"""

STATE_TOTAL_SUMMARY_SQL = f"""
SELECT donor_state AS state, count(*)::BIGINT AS count, sum(total)::DOUBLE / count(*) AS average,
       median(total::DOUBLE) AS median, stddev_pop(total::DOUBLE) AS std_dev
FROM donation_records WHERE {_STATE_FILTER_SQL} GROUP BY donor_state
"""

CSV_STATE_SUMMARY_SQL = f"""
WITH donation_records AS ({csv_lines.ACCEPTED_ROWS_SQL})
{STATE_TOTAL_SUMMARY_SQL}
"""

STATE_CITY_AVERAGE_TOTALS_SQL = f"""
SELECT donor_state AS state, upper(replace(coalesce(donor_city, ''), 'ß', 'ss')) AS city,
       sum(total)::DOUBLE / count(*) AS average, count(*)::BIGINT AS count
FROM donation_records WHERE {_STATE_FILTER_SQL} GROUP BY 1, 2
"""

STATE_AVERAGE_ROLLUP_SQL = """
SELECT state, sum(average * count) / sum(count) AS average, sum(count)::BIGINT AS count
FROM average_partials GROUP BY state
"""

CITY_AVERAGE_ROLLUP_SQL = """
SELECT state, city, sum(average * count) / sum(count) AS average, sum(count)::BIGINT AS count
FROM average_partials GROUP BY state, city
"""

PROJECT_GIVING_SUMMARY_SQL = """
SELECT project_id, count(*)::BIGINT AS donations, CAST(sum(total) AS DECIMAL(28,2)) AS total,
       min(total) AS min_total, max(total) AS max_total, sum(total)::DOUBLE / count(*) AS average
FROM donation_records GROUP BY project_id
"""

STATE_MIN_MAX_COUNT_SQL = f"""
SELECT donor_state AS state, min(total) AS min_total, max(total) AS max_total,
       count(*)::BIGINT AS count
FROM donation_records WHERE {_STATE_FILTER_SQL} GROUP BY donor_state
"""

DISTINCT_CITIES_BY_STATE_SQL = f"""
SELECT donor_state AS state, count(DISTINCT {_CITY_SQL})::BIGINT AS cities
FROM donation_records
WHERE {_STATE_FILTER_SQL} AND donor_city IS NOT NULL AND donor_city <> ''
GROUP BY donor_state
"""

CITY_GIVING_RANKING_BY_STATE_SQL = f"""
WITH totals AS (
  SELECT donor_state AS state, {_CITY_SQL} AS city, CAST(sum(total) AS DECIMAL(28,2)) AS total
  FROM donation_records
  WHERE {_NON_TEACHER_WITH_CITY_SQL} AND {_STATE_FILTER_SQL}
  GROUP BY 1, 2
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY total DESC, city ASC) AS position,
       city, total
FROM totals
"""

STATE_BUCKET_COUNTS_BY_FILE_SQL = f"""
WITH donation_records AS ({csv_lines.ACCEPTED_ROWS_BY_FILE_SQL})
SELECT export_file, {_bucket_sql('in_default_list')} AS state_bucket, count(*)::BIGINT AS count
FROM donation_records GROUP BY 1, 2
"""
