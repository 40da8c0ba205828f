"""Golden answers on a small export file with the odd cases of the format.

The lines are made up for the test: quoted fields, extra fields, a bad date,
an exponent, padding, an empty city, a quoted comma, an empty amount, a blank
line and a truncated line.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from donorlens.operators import aggregates, ordering
from donorlens.plans import jobs
from donorlens.sources import csv_lines

EDGE_LINES = [
    "donation_id,project_id,c2,c3,donor_city,donor_state,c6,donate_by_teacher,donate_timestamp,dollar_amount,support,total",
    '"d01","p1",,,"New York","NY",,"f","2018-01-01 10:00:00","10.00","1.50","11.50"',
    "d02,p1,,,new york,NY,,f,2018-01-02 10:00:00,20.00,3.00,23.00",
    "d03,p2,,,New York,NY,,t,2018-01-03 10:00:00,100.00,0.00,100.00",
    "d04,p2,,,Albany,NY,,T,2018-01-04 10:00:00,50.00,7.50,57.50",
    "d05,p3,,,,CA,,f,2018-01-05 10:00:00,100.00,15.00,115.00",
    "d06,p3,,,Fresno,CA,,,2018-01-06 10:00:00,25.00,0.00,25.00",
    "d07,p3,,,Fresno,CA,,f,not-a-date,5.00,0.75,5.75,extra,extra",
    "d08,p4,,,fresno,ca,,f,2018-01-08 10:00:00,8.00,0.00,8.00",
    "d09,p4,,,Pierre,SD,,f,2018-01-09 10:00:00,30.00,4.50,34.50",
    "d10,p5,,,Albany,,,f,2018-01-10 10:00:00,2e2, 0 ,200",
    "d11,p5,,,Nowhere,SF,,f,2018-01-11 10:00:00,-5.00,0.00,-5.00",
    "d12,p6,,,Washington,DC,,f,2018-01-12 10:00:00,40.00,0.00,41.00",
    'd13,p6,,,"Washington, DC",DC,,f,2018-01-13 10:00:00,1.00,0.00,1.00',
    "d14,p6,,,Austin,TX,,f,2018-01-14 10:00:00,1.00,,1.00",
    "",
    "d15,p7,too,short",
]

DEFAULT_CODES = [
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN",
    "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV",
    "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SF", "TN",
    "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(i, "exports/edge.csv", line) for i, line in enumerate(EDGE_LINES)]
    return spark.createDataFrame(rows, "line_id bigint, export_file string, line string")


@pytest.fixture(scope="module")
def records(lines):
    return csv_lines.accepted_rows(lines).cache()


def test_accepts_the_twelve_good_lines(records):
    ids = sorted(r["donation_id"] for r in records.collect())
    assert ids == [f"d{i:02d}" for i in range(1, 13)]


def test_parsed_values(records):
    by_id = {r["donation_id"]: r for r in records.collect()}
    assert by_id["d01"]["donor_city"] == "New York"
    assert by_id["d05"]["donor_city"] == ""
    assert by_id["d07"]["donate_timestamp"] == "not-a-date"
    assert by_id["d10"]["dollar_amount"] == Decimal("200.00")
    assert by_id["d10"]["support"] == Decimal("0.00")
    assert by_id["d10"]["donor_state"] == ""


def test_audit_counts(lines):
    row = csv_lines.load_audit(lines).collect()[0]
    assert (row["processed"], row["errors"]) == (17, 5)


def test_rejected_reasons(lines):
    got = {r["line_id"]: r["reason"] for r in csv_lines.rejected_lines(lines).collect()}
    assert got == {0: "number", 13: "number", 14: "number", 15: "fields", 16: "fields"}


def test_city_totals(records):
    got = {r["city"]: r["total"] for r in aggregates.sum_by_city(records).collect()}
    assert got == {
        "ALBANY": Decimal("257.50"),
        "WASHINGTON": Decimal("41.00"),
        "FRESNO": Decimal("38.75"),
        "NEW YORK": Decimal("34.50"),
        "PIERRE": Decimal("34.50"),
        "NOWHERE": Decimal("-5.00"),
    }


def test_state_buckets(records):
    got = {r["state_bucket"]: r["count"]
           for r in aggregates.count_by_state_bucket(records, DEFAULT_CODES).collect()}
    assert got == {"CA": 3, "NY": 4, "Null or Empty": 1, "SF": 1, "unknown": 3}


def test_state_buckets_observed_equal_grouped(spark, records):
    observed = jobs.state_bucket_metrics(records, DEFAULT_CODES)
    grouped = aggregates.count_by_state_bucket(records, DEFAULT_CODES)
    assert sorted(map(tuple, observed.collect())) == sorted(map(tuple, grouped.collect()))


def test_state_statistics(records):
    got = {r["state"]: r for r in aggregates.state_total_summary(records).collect()}
    expected = {
        "CA": (3, 48.5833, 25.0, 47.6167),
        "DC": (1, 41.0, 41.0, 0.0),
        "NY": (4, 48.0, 40.25, 34.4656),
        "SD": (1, 34.5, 34.5, 0.0),
        "SF": (1, -5.0, -5.0, 0.0),
        "ca": (1, 8.0, 8.0, 0.0),
    }
    assert set(got) == set(expected)
    for state, (count, average, median, std_dev) in expected.items():
        row = got[state]
        assert row["count"] == count
        assert round(row["average"], 4) == average
        assert round(row["median"], 4) == median
        assert round(row["std_dev"], 4) == std_dev


def test_top_five_distinct_dollar(records):
    rows = ordering.top_k_distinct(records, "dollar_amount", 5).orderBy("position").collect()
    assert [r["donation_id"] for r in rows] == ["d09", "d12", "d04", "d05", "d10"]
    assert [r["position"] for r in rows] == [1, 2, 3, 4, 5]


def test_total_order(records):
    rows = ordering.total_order_sort(records).orderBy("position").collect()
    assert [r["donation_id"] for r in rows] == [
        "d05", "d06", "d08", "d07", "d12", "d04", "d03", "d02", "d01", "d09", "d11"]


def test_partitioned_and_grouped_sort(records):
    rows = ordering.grouped_sort(records).orderBy("bucket", "position").collect()
    by_bucket: dict[int, list] = {}
    for r in rows:
        by_bucket.setdefault(r["bucket"], []).append((r["donation_id"], r["state_position"]))
    assert by_bucket == {
        0: [("d05", 1), ("d06", 2), ("d07", 3), ("d12", 1), ("d11", 1)],
        1: [("d08", 1), ("d09", 1)],
        2: [("d04", 1), ("d03", 2), ("d02", 3), ("d01", 4)],
    }


def test_empty_input_gives_no_rows(spark, records):
    empty = records.limit(0)
    assert aggregates.sum_by_city(empty).count() == 0
    assert aggregates.state_total_summary(empty).count() == 0
    assert aggregates.count_by_state_bucket(empty, DEFAULT_CODES).count() == 0
    assert ordering.top_k_distinct(empty, "dollar_amount").count() == 0
    assert ordering.total_order_sort(empty).count() == 0


def test_reports_refuse_an_existing_folder(records, tmp_path):
    from donorlens.sources.reports import write_text_report

    out = str(tmp_path / "report")
    write_text_report(aggregates.sum_by_city(records), out, "sum")
    with pytest.raises(Exception):
        write_text_report(aggregates.sum_by_city(records), out, "sum")


def test_read_donation_csv_from_files(spark, tmp_path):
    from donorlens.sources.csv_lines import read_donation_csv

    (tmp_path / "a.csv").write_text("\n".join(EDGE_LINES[:8]) + "\n")
    (tmp_path / "b.csv").write_text("\n".join(EDGE_LINES[8:]) + "\n")
    ids = sorted(r["donation_id"] for r in read_donation_csv(spark, str(tmp_path)).collect())
    assert ids == [f"d{i:02d}" for i in range(1, 13)]


def test_record_lines_and_projection(records):
    from pyspark.sql import functions as F

    from donorlens.operators.filters import project_measure
    from donorlens.sources.reports import record_lines

    lines = {r["line"] for r in record_lines(records).collect()}
    assert "d05,[p3,,CA,f,2018-01-05 10:00:00,100.0,15.0,115.0]" in lines
    projected = project_measure(records, {"city": F.upper("donor_city")})
    assert projected.columns == ["city", "total"]
    assert projected.count() == 12


def test_report_layouts(records):
    from donorlens.sources.reports import report_lines

    def lines(df, layout):
        return sorted(r["value"] for r in report_lines(df, layout).collect())

    sums = aggregates.sum_by_city(records)
    assert "ALBANY\t257.50" in lines(sums, "sum")
    assert "257.50\tALBANY" in lines(sums, "ranked")
    averages = aggregates.avg_by_state(records)
    assert "SD\taverage:34.5,count:1" in lines(averages, "average")
    spread = aggregates.median_stddev_by_state(records)
    assert "DC\tmedian:41.0,stdDev:0.0" in lines(spread, "spread")
    counts = aggregates.count_by_state_bucket(records, DEFAULT_CODES)
    assert "unknown\t3" in lines(counts, "counts")
    sorted_lines = lines(records.where("donation_id = 'd04'"), "sorted")
    assert sorted_lines == [
        "[state:NY, city:Albany, total:57.5]\td04,[p2,Albany,NY,T,2018-01-04 10:00:00,50.0,7.5,57.5]"]
