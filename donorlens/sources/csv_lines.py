"""Loading raw CSV export lines into typed donation records.

The export format is handled the way the legacy loader handled it, which is
not real CSV: every double quote is deleted, then the line is split on every
comma with empty fields kept.  A line is accepted when it has at least 12
fields and fields 9, 10 and 11 are decimal numbers (surrounding spaces
allowed).  Fields 0, 1, 4, 5, 7 and 8 are kept as text exactly as written.
A quoted comma therefore shifts later fields, and headers and blank lines are
rejected.  ``spark.read.csv`` cannot reproduce this, so lines are read as text
and split with column expressions; everything stays inside whole-stage codegen
and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.states import state_bucket
from donorlens.functions.text import csv_fields, parse_money
from donorlens.functions.times import gift_time
from donorlens.schema import AMOUNT_COLUMNS, DONATION_COLUMNS

MIN_FIELDS = 12

# Field positions of the record columns in an export line.
FIELD_POSITIONS = {
    "donation_id": 0,
    "project_id": 1,
    "donor_city": 4,
    "donor_state": 5,
    "donate_by_teacher": 7,
    "donate_timestamp": 8,
    "dollar_amount": 9,
    "support": 10,
    "total": 11,
}

REASON_FIELDS = "fields"
REASON_NUMBER = "number"


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files (a file, folder or glob) as ``[export_file, line]``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("export_file"), F.col("value").alias("line")
    )


def parse_export_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the parsed record columns plus ``accepted`` and ``reason`` to each line.

    ``reason`` is ``fields`` for a line with fewer than 12 fields, ``number``
    when one of the three amounts does not read as a number, and null for an
    accepted line.  Every input row is kept.

    The parse is one projection, so the split of a line is computed once
    (common subexpressions are shared inside a projection).  Its result is
    passed through ``inline``, a generator the optimizer does not see
    through: otherwise a later filter on ``accepted`` would be rewritten to
    split every line again for each field it tests.
    """
    fields = csv_fields(line_col)
    texts = [F.get(fields, FIELD_POSITIONS[name]).alias(name) for name in DONATION_COLUMNS[:6]]
    amounts = {name: parse_money(F.get(fields, FIELD_POSITIONS[name])) for name in DONATION_COLUMNS[6:]}
    has_fields = F.size(fields) >= MIN_FIELDS
    numbers_ok = (
        amounts["dollar_amount"].isNotNull()
        & amounts["support"].isNotNull()
        & amounts["total"].isNotNull()
    )
    parsed = F.struct(
        *texts,
        *[amount.alias(name) for name, amount in amounts.items()],
        (has_fields & numbers_ok).alias("accepted"),
        F.when(~has_fields, F.lit(REASON_FIELDS))
        .when(~numbers_ok, F.lit(REASON_NUMBER))
        .alias("reason"),
    )
    with_parse = lines.select("*", parsed.alias("_parsed"))
    return with_parse.select(*[F.col(c) for c in lines.columns], F.inline(F.array("_parsed")))


def accepted_rows(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """The typed donation records of the accepted lines; rejected lines give no row."""
    return parse_export_lines(lines, line_col).where(F.col("accepted")).select(*DONATION_COLUMNS)


def read_donation_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed donation records from export files (a file, folder or glob)."""
    return accepted_rows(read_export_files(spark, path))


def load_audit(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row: ``processed`` (all lines) and ``errors`` (rejected lines)."""
    parsed = parse_export_lines(lines.select(line_col), line_col)
    return parsed.agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(~F.col("accepted")).alias("errors"),
    )


def export_file_audit(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Per export file: lines processed, accepted and rejected."""
    parsed = parse_export_lines(lines.select("export_file", line_col), line_col)
    return (
        parsed.groupBy("export_file")
        .agg(
            F.count(F.lit(1)).alias("processed"),
            F.count_if(F.col("accepted")).alias("accepted"),
        )
        .select(
            "export_file",
            "processed",
            "accepted",
            (F.col("processed") - F.col("accepted")).alias("errors"),
        )
    )


def state_buckets_by_file(lines: DataFrame, known_codes: list[str],
                          line_col: str = "line") -> DataFrame:
    """Per export file, accepted rows per validated state bucket.

    Shows which exports carry unknown or empty state codes.
    """
    parsed = parse_export_lines(lines.select("export_file", line_col), line_col)
    return (
        parsed.where(F.col("accepted"))
        .groupBy("export_file", state_bucket("donor_state", known_codes).alias("state_bucket"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def rejected_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Every rejected line with ``line_id``, ``export_file``, the line and the reason."""
    parsed = parse_export_lines(lines.select("line_id", "export_file", line_col), line_col)
    return parsed.where(~F.col("accepted")).select(
        "line_id", "export_file", F.col(line_col).alias("line"), "reason"
    )


def late_lines_by_file(lines: DataFrame, windows: DataFrame, line_col: str = "line") -> DataFrame:
    """Per export file, accepted lines whose gift is older than the file's time window.

    ``[export_file, accepted, untimed, late]``.  ``windows`` gives each file's
    ``window_start``; a gift at that very time isn't late.  ``untimed`` lines have no
    readable gift time.  ``late`` is null for a file without a window.
    """
    parsed = parse_export_lines(lines.select("export_file", line_col), line_col).select(
        "export_file", "accepted", gift_time("donate_timestamp").alias("gift_time")
    )
    # The planner broadcasts the windows while they are small.
    timed = parsed.join(windows.select("export_file", "window_start"), "export_file", "left")
    late = F.count_if(F.col("accepted") & (F.col("gift_time") < F.col("window_start")))
    return timed.groupBy("export_file").agg(
        F.count_if("accepted").alias("accepted"),
        F.count_if(F.col("accepted") & F.col("gift_time").isNull()).alias("untimed"),
        F.when(F.max("window_start").isNotNull(), late).alias("late"),
    )


def comma_city_gifts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``rejected`` and ``gift`` to each line: the record of a line that the load rejects
    because commas in the donor's city shift the later fields, else null.

    The city takes one more field for each comma, as few as it takes for the three amounts
    to read as numbers.  Every input row is kept.
    """
    split = lines.select("*", csv_fields(line_col).alias("_f"))
    read = split.select("*", F.transform("_f", parse_money).alias("_n"))

    def amounts_at(shift: Column | int) -> Column:
        return (
            F.get("_n", F.lit(9) + shift).isNotNull() & F.get("_n", F.lit(10) + shift).isNotNull()
            & F.get("_n", F.lit(11) + shift).isNotNull()
        )

    shifts = F.when(F.size("_f") > MIN_FIELDS, F.sequence(F.lit(1), F.size("_f") - MIN_FIELDS))
    rejected = ~amounts_at(0)
    found = read.select("*", rejected.alias("rejected"), F.when(rejected, F.get(F.filter(shifts, amounts_at), 0)).alias("_k"))
    late = {name: FIELD_POSITIONS[name] + F.col("_k") for name in DONATION_COLUMNS[3:]}
    gift = F.struct(
        F.get("_f", 0).alias("donation_id"),
        F.get("_f", 1).alias("project_id"),
        F.array_join(F.slice("_f", FIELD_POSITIONS["donor_city"] + 1, F.col("_k") + 1), ",").alias("donor_city"),
        *[F.get("_n" if name in AMOUNT_COLUMNS else "_f", place).alias(name) for name, place in late.items()],
    )
    return found.select(*lines.columns, "rejected", F.when(F.col("_k").isNotNull(), gift).alias("gift"))


# DuckDB statements stating what the load computes over a ``donation_csv_lines``
# view.  They are used by the tests as an independent check.
_DUCKDB_PARSE = r"""
WITH split_lines AS (
  SELECT line_id, export_file, line,
         string_split(replace(line, '"', ''), ',') AS f
  FROM donation_csv_lines
), typed AS (
  SELECT *, len(f) AS n_fields,
    CASE WHEN len(f) >= 12 AND regexp_full_match(trim(f[10], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(f[10], ' ') AS DECIMAL(18,2)) END AS dollar_amount,
    CASE WHEN len(f) >= 12 AND regexp_full_match(trim(f[11], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(f[11], ' ') AS DECIMAL(18,2)) END AS support,
    CASE WHEN len(f) >= 12 AND regexp_full_match(trim(f[12], ' '), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(f[12], ' ') AS DECIMAL(18,2)) END AS total
  FROM split_lines
), parsed AS (
  SELECT *,
    n_fields >= 12 AND dollar_amount IS NOT NULL AND support IS NOT NULL AND total IS NOT NULL AS accepted
  FROM typed
)
"""

PARSED_LINES_SQL = _DUCKDB_PARSE + "SELECT * FROM parsed"

ACCEPTED_ROWS_SQL = _DUCKDB_PARSE + """
SELECT f[1] AS donation_id, f[2] AS project_id, f[5] AS donor_city, f[6] AS donor_state,
       f[8] AS donate_by_teacher, f[9] AS donate_timestamp, dollar_amount, support, total
FROM parsed WHERE accepted
"""

ACCEPTED_ROWS_BY_FILE_SQL = _DUCKDB_PARSE + """
SELECT export_file, f[1] AS donation_id, f[2] AS project_id, f[5] AS donor_city,
       f[6] AS donor_state, f[8] AS donate_by_teacher, f[9] AS donate_timestamp,
       dollar_amount, support, total
FROM parsed WHERE accepted
"""

LOAD_AUDIT_SQL = _DUCKDB_PARSE + """
SELECT count(*)::BIGINT AS processed, count(*) FILTER (WHERE NOT accepted)::BIGINT AS errors
FROM parsed
"""

EXPORT_FILE_AUDIT_SQL = _DUCKDB_PARSE + """
SELECT export_file, count(*)::BIGINT AS processed,
       count(*) FILTER (WHERE accepted)::BIGINT AS accepted,
       count(*) FILTER (WHERE NOT accepted)::BIGINT AS errors
FROM parsed GROUP BY export_file
"""

REJECTED_LINES_SQL = _DUCKDB_PARSE + """
SELECT line_id, export_file, line,
       CASE WHEN n_fields < 12 THEN 'fields' ELSE 'number' END AS reason
FROM parsed WHERE NOT accepted
"""
