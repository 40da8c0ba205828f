"""Donor segments, forecasts, yearly changes and published outputs."""

from __future__ import annotations

import json
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from conftest import data_root
from donorlens.operators import donors, renewal, segments
from donorlens.plans import jobs, publishing, recovery
from donorlens.schema import read_table
from donorlens.sources import store
from test_donors import accounts_of, record, records_of, rows_of


def test_measures_and_segments_of_few_donors(spark):
    df = records_of(spark, record("a", "2016-05-01 23:00:00", "3.00"), record("a", "2016-05-01 23:00:00", "3.00"),
                    record("b", "2016-05-11T01:00:00", "-4.00"), record("c", "soon"), record("unlisted"))
    measures = segments.donor_measures(df, accounts_of(spark, a=1, b=2, c=3))
    assert rows_of(measures) == [(1, 10, 2, Decimal("6.00")), (2, 0, 1, Decimal("-4.00"))]
    assert len({r["segment"] for r in segments.donor_segments(measures).collect()}) == 2
    assert segments.donor_segments(measures.where("false")).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_true_share_and_ignores_later_gifts(spark, scale):
    tables_dir = str(data_root() / scale)
    years = renewal.giving_years(read_table(spark, tables_dir, "donation_records"),
                                 read_table(spark, tables_dir, "donation_accounts"))
    forecast = renewal.renewal_forecast(years, 2018)
    judged = renewal.forecast_error(forecast, years, 2018).first()
    assert judged["donors"] == years.where("year < 2018").select("account_id").distinct().count()
    assert judged["error"] <= 0.95 * judged["plain_error"]
    earlier = dict(rows_of(renewal.renewal_forecast(years.where("year < 2018"), 2018)))
    assert dict(rows_of(forecast)) == pytest.approx(earlier, abs=1e-9)


def test_forecast_after_a_job_that_observed_metrics(spark):
    seen = Observation("any")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get == {"n": 3}
    rows = [(i, y, 1, 5.0) for i in range(20) for y in range(2014, 2018) if (i + y) % 3 or i < 5]
    years = spark.createDataFrame(rows, "account_id long, year int, gifts long, amount double")
    chances = [r["probability"] for r in renewal.renewal_forecast(years, 2018).collect()]
    assert len(chances) == 20 and all(0 <= c <= 1 for c in chances)
    # Everybody gave in each year there is to learn from.
    always = spark.createDataFrame([(i, y, 1, 5.0) for i in range(4) for y in (2016, 2017)], years.schema)
    assert {r["probability"] for r in renewal.renewal_forecast(always, 2018).collect()} == {1.0}


def test_forecast_without_a_year_to_learn_from(spark):
    years = spark.createDataFrame([(1, 2017, 2, 5.0), (2, 2018, 1, 5.0)], "account_id long, year int, gifts long, amount double")
    assert rows_of(renewal.renewal_forecast(years, 2018)) == [(1, 0.5)]
    assert renewal.renewal_forecast(years.where("false"), 2018).collect() == []


def test_yearly_changes_add_up(spark):
    gifts = {"a": ("2014", "5.00"), "b": ("2015", "5.00"), "c": ("2017", "9.00"), "d": ("2015", "7.00"), "e": ("2016", "6.00")}
    df = records_of(spark, *[record(i, f"{year}-07-01 00:00:00", total) for i, (year, total) in gifts.items()])
    found = [(*r[:3], str(r[3])) for r in rows_of(donors.yearly_changes(df, accounts_of(spark, a=1, b=1, c=1, d=2, e=2)))]
    assert found == [
        (2014, "new", 1, "5.00"), (2015, "new", 1, "7.00"), (2015, "unchanged", 1, "0.00"),
        (2016, "decreased", 1, "-1.00"), (2016, "lapsed", 1, "-5.00"),
        (2017, "lapsed", 1, "-6.00"), (2017, "returned", 1, "9.00"),
    ]


def test_histories_are_one_line_of_json_each(spark, scratch):
    rows = [record("b"), record("b"), record('odd "id"\n', "2016-05-01T10:00:00.250"), record("c", None), record("a", "soon")]
    accounts = accounts_of(spark, a=1, b=1, c=1, **{'odd "id"\n': 1, "unused": 2})
    publishing.write_giving_histories(records_of(spark, *rows), accounts, f"{scratch}/documents")
    lines = [line for part in (scratch / "documents").glob("part-*") for line in part.read_text().splitlines()]
    assert [(g["gift_time"], g["donation_id"]) for g in json.loads(lines[0])["gifts"]] == [
        ("2016-05-01 10:00:00.000", "b"), ("2016-05-01 10:00:00.250", 'odd "id"\n'), (None, "a"), (None, "c"),
    ]
    assert len(lines) == 1
    read = publishing.read_giving_histories(spark, f"{scratch}/documents")
    assert rows_of(read) == rows_of(donors.giving_histories(records_of(spark, *rows), accounts))


def test_release_names_places_only_among_enough_donors(spark, scratch):
    def gifts(name, count, **where):
        return [record(f"{name}{i}", total=f"{i}.00", **where) for i in range(count)]

    # Ames has three donors, Iowa's other towns one: together they are enough, without Ohio's two.
    rows = [*gifts("ames", 3), *gifts("town", 1, city="Elgin"), *gifts("ohio", 2, state="OH"), *gifts("busy", 3, city="AMES"),
            *gifts("one", 30, city="Troy", state="NY"), *gifts("old", 3, time="2011-01-01 00:00:00")]
    accounts = {r[0]: n for n, r in enumerate(rows)} | {f"one{i}": 99 for i in range(30)}
    df, known = records_of(spark, *rows), accounts_of(spark, **accounts)
    counts = publishing.release_gifts(df, known, f"{scratch}/release", min_donors=4)
    release = spark.read.parquet(f"{scratch}/release")
    groups = {(r["gift_year"], r["state"], r["city"]): r["count"] for r in
              release.groupBy("gift_year", "state", "city").count().collect()}
    # Six donors gave in Ames, whatever its spelling.  Elgin, Ohio and Troy's single donor are four together.
    assert groups == {(2016, "IA", "AMES"): 6, (2016, None, None): 33}
    assert counts == publishing.ReleaseCounts(published=39, withheld=3)
    assert spark.read.parquet(f"{scratch}/release-counts").first().asDict() == vars(counts)
    assert publishing.release_gifts(df.where("false"), known, f"{scratch}/none") == publishing.ReleaseCounts(0, 0)


def test_comma_cities_are_recovered_once(spark, scratch):
    lines = {
        1: '"a",p,,,Ames,IA,,f,2016-05-01 00:00:00,1,1,4.00',
        2: '"b",p,,,"Washington, DC",DC,,f,2016-05-01 00:00:00,1, 2 ,3.005',
        3: '"c",p,,,"x,,y",DC,,f,soon,1,2,3,4',
        4: "header,only", 5: "", 6: "d,p,,,Rome,NY,,f,soon,1,2,much,more",
        7: "e,p,,,Rome,NY,,f,soon,?,1,2,3,4,5",
    }
    df = spark.createDataFrame([(i, "x.csv", line) for i, line in lines.items()], "line_id long, export_file string, line string")
    jobs.load_csv_lines(df, f"{scratch}/store")
    counts = recovery.add_comma_city_gifts(df, f"{scratch}/store", f"{scratch}/recovered")
    assert counts == recovery.RecoveryCounts(recovered=3, still_rejected=3)
    money = lambda *values: tuple(map(Decimal, values))
    added = [
        ("b", "p", "Washington, DC", "DC", "f", "2016-05-01 00:00:00", *money("1.00", "2.00", "3.01")),
        ("c", "p", "x,,y", "DC", "f", "soon", *money("1.00", "2.00", "3.00")),
        ("e", "p", "Rome,NY", "", "soon", "?", *money("1.00", "2.00", "3.00")),
    ]
    assert [r[2:] for r in rows_of(spark.read.parquet(f"{scratch}/recovered"))] == added
    in_store = store.read_store(spark, f"{scratch}/store")
    assert [tuple(r) for r in in_store.orderBy("donation_id").collect()][1:] == added
    with pytest.raises(Exception, match="exists"):
        recovery.add_comma_city_gifts(df, f"{scratch}/store", f"{scratch}/recovered")
    assert in_store.count() == 4
