"""Donor, time and cleanup operators on small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import functions as F
from donorlens.operators import cities, donors, trends
from donorlens.plans import cleanup
from donorlens.schema import DONATION_SCHEMA
from donorlens.sources import csv_lines, store


def record(donation_id, time="2016-05-01 10:00:00", total="10.00", city="Ames", state="IA", teacher="f"):
    money = Decimal(total)
    return (donation_id, "p", city, state, teacher, time, money, Decimal("0.00"), money)


def records_of(spark, *rows):
    return spark.createDataFrame(list(rows), DONATION_SCHEMA).repartition(3)


def accounts_of(spark, **accounts):
    return spark.createDataFrame(list(accounts.items()), "donation_id string, account_id long")


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def test_retention_ignores_repeats_and_unmatched_gifts(spark):
    df = records_of(
        spark, record("a"), record("a"), record("b", "2018-01-01T00:00:00"), record("c"), record("d", "soon"),
        record("no account"), record("unlisted", "2010-01-01 00:00:00"),
        *[record(f"busy{i}", f"201{i % 3 + 5}-06-01 12:00:00") for i in range(60)],
    )
    accounts = accounts_of(spark, a=1, b=1, c=2, d=3, **{"no account": None}, **{f"busy{i}": 9 for i in range(60)})
    found = rows_of(donors.retention_cohorts(df, accounts))
    assert found == [(2015, 0, 1, 1.0), (2015, 1, 1, 1.0), (2015, 2, 1, 1.0), (2016, 0, 2, 1.0), (2016, 2, 1, 0.5)]
    assert donors.retention_cohorts(df.where("false"), accounts).count() == 0


def test_repeat_donors_count_gifts_not_records(spark):
    df = records_of(spark, record("a"), record("a", total="3.00"), record("b", state="ia"), record("c"), record("d"),
                    record("e", state=""), record("f", state=None))
    accounts = accounts_of(spark, a=1, b=1, c=2, d=2, e=2, f=2)
    assert rows_of(donors.repeat_donors_by_state(df, accounts)) == [("IA", 2, 1, 0.5), ("ia", 1, 0, 0.0)]


def test_monthly_trend_compares_calendar_months(spark):
    df = records_of(spark, record("a", "2015-03-01 00:00:00", "5.00"), record("b", "2016-03-31 00:00:00", "7.00"),
                    record("c", "2016-01-31 00:00:00", "-2.00"), record("d", "2018-03-31 00:00:00", "1.00"),
                    record("e", None, "9.00"), record("f", "", "9.00"))
    money = lambda *values: tuple(None if v is None else Decimal(v) for v in values)
    assert rows_of(trends.monthly_trend(df)) == [
        ("2015-03", 1, *money("5.00", "5.00", None)),
        ("2016-01", 1, *money("-2.00", "-2.00", None)),
        ("2016-03", 1, *money("7.00", "5.00", "5.00")),
        ("2018-03", 1, *money("1.00", "1.00", None)),
        ("undated", 2, *money("18.00", None, None)),
    ]


def test_late_lines_and_buildup(spark):
    line = lambda time, total="4.00": f'"a",p,,,Ames,IA,,f,{time},1,1,{total}'
    may, july = datetime(2016, 5, 2), datetime(2016, 7, 1)
    df = spark.createDataFrame(
        [("x", may, line("2016-05-01 00:00:00")), ("x", may, line("2016-04-30T23:59:59.999")), ("x", may, line("?")),
         ("y", july, line("2016-05-03 00:00:00", "1.005")), ("y", july, "header"), ("z", july, "")],
        "export_file string, file_modified timestamp_ntz, line string",
    )
    windows = spark.createDataFrame([("x", datetime(2016, 5, 1)), ("z", july)], "export_file string, window_start timestamp_ntz")
    assert rows_of(csv_lines.late_lines_by_file(df, windows)) == [("x", 3, 1, 1), ("y", 1, 0, None), ("z", 0, 0, 0)]
    found = [(r[0], r[1], r[2], str(r[3]), str(r[4])) for r in rows_of(trends.late_buildup(df))]
    assert found == [("2016-04", "2016-05", 1, "4.00", "4.00"), ("2016-05", "2016-05", 1, "4.00", "4.00"),
                     ("2016-05", "2016-07", 1, "1.01", "5.01"), ("undated", "2016-05", 1, "4.00", "4.00")]


def test_standard_city_names(spark):
    names = ["Ames", "Ames ", "AMES", "AMES", "ames", "Gießen", "GIESSEN", "  ", "", None, "São Tomé", "SAO TOME", "A\xa0"]
    df = records_of(spark, *[record(str(i), city=name) for i, name in enumerate(names)])
    assert dict((r[0], (r[1], r[2])) for r in rows_of(cities.standard_city_names(df))) == {
        "Ames": (1, "AMES"), "Ames ": (1, "AMES"), "AMES": (2, "AMES"), "ames": (1, "AMES"),
        "Gießen": (1, "GIESSEN"), "GIESSEN": (1, "GIESSEN"), "São Tomé": (1, "São Tomé"),
        "SAO TOME": (1, "SAO TOME"), "A\xa0": (1, "A\xa0"),
    }


def test_cleanup_sets_contradictions_aside_and_is_stable(spark, scratch):
    rows = [record("same")] * 40 + [record("once", None, city=None), record("nulls", city=None), record("nulls", city=None)]
    doubtful = [record("case", city="Ames"), record("case", city="AMES"), record("case", city="AMES"),
                record("null", city=None), record("null", city=""), record(None), record(None, total="3.00")]
    df = records_of(spark, *rows, *doubtful)
    kept, aside = f"{scratch}/kept", f"{scratch}/aside"
    counts = cleanup.clean_store(df, kept, aside)
    assert counts == cleanup.CleanupCounts(read=50, kept=3, repeats=40, set_aside=7)
    clean = store.read_store(spark, kept)
    assert rows_of(clean) == rows_of(records_of(spark, record("same"), rows[40], rows[41]))
    assert rows_of(store.read_store(spark, aside)) == rows_of(records_of(spark, *doubtful))
    assert cleanup.read_cleanup_counts(spark, kept).first().asDict() == vars(counts)

    again = cleanup.clean_store(clean, f"{scratch}/again", f"{scratch}/none")
    assert again == cleanup.CleanupCounts(read=3, kept=3, repeats=0, set_aside=0)
    assert rows_of(store.read_store(spark, f"{scratch}/again")) == rows_of(clean)
    empty = cleanup.clean_store(df.where("false"), f"{scratch}/empty", f"{scratch}/empty-aside")
    assert empty == cleanup.CleanupCounts(0, 0, 0, 0)


def test_store_profile_of_odd_file_names(spark, scratch):
    names = ["d e.parquet", "a+b.parquet", "5%25.parquet", "plain.parquet"]
    for n, name in enumerate(names, 1):
        spark.range(n).coalesce(1).write.parquet(f"{scratch}/one{n}")
        made = next((scratch / f"one{n}").glob("part-*.parquet"))
        (scratch / "store" / f"k{n}").mkdir(parents=True)
        (scratch / "store" / f"k{n}" / name).write_bytes(made.read_bytes())
    # Files of one name in two folders count apart.
    (scratch / "store" / "k1" / "plain.parquet").write_bytes((scratch / "store" / "k4" / "plain.parquet").read_bytes())
    profile = store.store_profile(spark, f"{scratch}/store/*")
    found = sorted((r["file_name"], r["records"]) for r in profile.collect())
    assert found == sorted([*zip(names, [1, 2, 3, 4]), ("plain.parquet", 4)])
