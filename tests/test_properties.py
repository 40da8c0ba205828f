"""Properties of the jobs whose results leave a choice open, checked over the
test tables against brute-force Python versions."""

from __future__ import annotations

import json
import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import table_dirs
from donorlens.functions.hashing import hash_bucket, java_string_hash
from donorlens.operators import filters, ordering
from donorlens.schema import DONATION_COLUMNS, read_table
from donorlens.sources import kv_text, reports, store

TABLES = table_dirs()[1:] or table_dirs()


def java_hash(text: str) -> int:
    """String.hashCode over UTF-16 code units, as a signed 32-bit integer."""
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def java_double_text(value: Decimal) -> str:
    """Double.toString for the amounts: shortest digits, E-notation from 10^7 up."""
    x = float(value)
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        return repr(x)
    sign = "-" if x < 0 else ""
    mantissa = Decimal(repr(abs(x))).normalize()
    exp = mantissa.adjusted()
    coefficient = str(mantissa.scaleb(-exp))
    if "." not in coefficient:
        coefficient += ".0"
    return f"{sign}{coefficient}E{exp}"


def records(spark, tables_dir):
    return read_table(spark, tables_dir, "donation_records").select(*DONATION_COLUMNS)


def row_multiset(rows):
    return Counter(tuple(r[c] for c in DONATION_COLUMNS) for r in rows)


def with_state(spark, tables_dir):
    return [r for r in records(spark, tables_dir).collect() if r["donor_state"]]


def k_keys(df):
    return df.select(
        "*",
        F.lower("donor_state").alias("_k1"),
        F.lower(F.coalesce("donor_city", F.lit(""))).alias("_k2"),
    )


def assert_sorted_by_k(rows):
    keys = [(r["_k1"], r["_k2"], -r["total"]) for r in rows]
    assert keys == sorted(keys)


@pytest.mark.parametrize("texts", [["CA", "ca", "NY", "", "a", "ÄÖ", "ß", "CA ", "x" * 40, "😀"]])
def test_java_string_hash(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select("s", java_string_hash("s").alias("h"), hash_bucket("s", 3).alias("b")).collect()
    for r in got:
        assert r["h"] == java_hash(r["s"])
        assert r["b"] == (java_hash(r["s"]) & 0x7FFFFFFF) % 3


@pytest.mark.parametrize("tables_dir", TABLES)
def test_total_order_sort(spark, tables_dir):
    out = k_keys(ordering.total_order_sort(records(spark, tables_dir))).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, len(out) + 1))
    assert row_multiset(out) == row_multiset(with_state(spark, tables_dir))
    assert_sorted_by_k(out)


@pytest.mark.parametrize("tables_dir", TABLES)
def test_partitioned_and_grouped_sort(spark, tables_dir):
    out = k_keys(ordering.grouped_sort(records(spark, tables_dir))).collect()
    assert row_multiset(out) == row_multiset(with_state(spark, tables_dir))
    buckets: dict[int, list] = {}
    states: dict[str, list] = {}
    for r in out:
        assert r["bucket"] == (java_hash(r["donor_state"]) & 0x7FFFFFFF) % 3
        buckets.setdefault(r["bucket"], []).append(r)
        states.setdefault(r["donor_state"], []).append(r)
    for rows in buckets.values():
        rows.sort(key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert_sorted_by_k(rows)
    for rows in states.values():
        rows.sort(key=lambda r: r["state_position"])
        assert [r["state_position"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r["_k2"], -r["total"]) for r in rows]
        assert keys == sorted(keys)
        # a state's place follows its place in the bucket's order
        assert [r["position"] for r in rows] == sorted(r["position"] for r in rows)


@pytest.mark.parametrize("tables_dir", TABLES)
def test_three_sorted_runs(spark, tables_dir):
    out = k_keys(ordering.sorted_runs(records(spark, tables_dir))).collect()
    assert row_multiset(out) == row_multiset(with_state(spark, tables_dir))
    runs: dict[int, list] = {}
    for r in out:
        runs.setdefault(r["run"], []).append(r)
    assert set(runs) <= {0, 1, 2}
    for rows in runs.values():
        rows.sort(key=lambda r: r["position"])
        assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
        assert_sorted_by_k(rows)


@pytest.mark.parametrize("tables_dir", TABLES)
def test_ranked_lines_keep_every_line_in_numeric_order(spark, tables_dir):
    from donorlens.plans import jobs

    lines = read_table(spark, tables_dir, "city_total_lines")
    out = jobs.city_totals_ranked(lines).orderBy("position").collect()
    source = lines.collect()
    assert len(out) == len(source)
    amounts = [r["amount"] for r in out]
    assert amounts == sorted(amounts, reverse=True)
    expected = Counter(
        (line.split("\t", 1)[0], Decimal(line.split("\t", 1)[1]).quantize(Decimal("0.01"),
                                                                        rounding="ROUND_HALF_UP"))
        for line in (r["line"] for r in source)
    )
    assert Counter((r["key"], r["amount"]) for r in out) == expected


def test_kv_parse_rejects_bad_lines(spark):
    # made-up malformed report lines
    for bad in ["A\tabc", "no tab here"]:
        df = spark.createDataFrame([(bad,)], "line string")
        with pytest.raises(Exception):
            kv_text.parse_kv_lines(df).collect()


def test_kv_parse_reads_number_forms(spark):
    df = spark.createDataFrame([("A\t1.2345678E7",), ("B\t-0.5",), ("\t0.0",), ("C\t0E40",),
                                ("D\t1020.675",)], "line string")
    got = [(r["key"], r["amount"]) for r in kv_text.parse_kv_lines(df).collect()]
    assert got == [("A", Decimal("12345678.00")), ("B", Decimal("-0.50")), ("", Decimal("0.00")),
                   ("C", Decimal("0.00")), ("D", Decimal("1020.68"))]


def test_kv_parse_orders_numbers_not_text(spark):
    from donorlens.plans import jobs

    df = spark.createDataFrame([("A\t9.0",), ("NEW YORK\t100.0",), ("B\t1.0E7",)], "line string")
    out = jobs.city_totals_ranked(df).orderBy("position").collect()
    assert [r["key"] for r in out] == ["B", "NEW YORK", "A"]


@pytest.mark.parametrize("tables_dir", TABLES)
def test_listing_lines(spark, tables_dir):
    df = records(spark, tables_dir)
    rows = df.select("*", reports.LAYOUTS["records"]().alias("line")).collect()
    for r in rows:
        def text(c, r=r):
            return "" if r[c] is None else r[c]

        inner = ",".join(
            [text(c) for c in DONATION_COLUMNS[1:6]]
            + [java_double_text(r[c]) for c in DONATION_COLUMNS[6:]]
        )
        assert r["line"] == f"{text('donation_id')},[{inner}]"


@pytest.mark.parametrize("percent", [-1, 0, 100, 150])
def test_random_sample_edges(spark, percent):
    df = spark.range(500)
    got = filters.random_sample(df, percent).count()
    assert got == (0 if percent <= 0 else 500)


@pytest.mark.parametrize("tables_dir", TABLES)
def test_random_sample_bounds(spark, tables_dir):
    df = records(spark, tables_dir)
    n = df.count()
    for percent in (0.5, 10.0, 50.0):
        q = percent / 100
        sample = filters.random_sample(df, percent).collect()
        k = len(sample)
        assert abs(k - n * q) <= 5 * math.sqrt(n * q * (1 - q)) + 1
        source = row_multiset(df.collect())
        got = row_multiset(sample)
        assert all(source[row] >= c for row, c in got.items())


@pytest.mark.parametrize("tables_dir", TABLES)
def test_keyed_sample_keeps_whole_ids(spark, tables_dir):
    df = records(spark, tables_dir)
    kept = filters.keyed_sample(df, 20.0, "seed").collect()
    kept_ids = {r["donation_id"] for r in kept}
    all_rows = df.collect()
    assert len(kept) == sum(1 for r in all_rows if r["donation_id"] in kept_ids)
    assert filters.keyed_sample(df, 0, "seed").count() == 0
    assert filters.keyed_sample(df, 100, "seed").count() == len(all_rows)
    via_random = filters.random_sample(df, 20.0, seed="seed", key="donation_id").collect()
    assert row_multiset(via_random) == row_multiset(kept)


@pytest.mark.parametrize("tables_dir", TABLES)
def test_keyed_export_round_trip(spark, tables_dir, scratch):
    df = records(spark, tables_dir)
    path = str(scratch / "export")
    store.write_keyed_export(df, path)
    pairs = store.read_keyed_export(spark, path)
    values = [json.loads(r["value"]) for r in pairs.collect()]
    assert all(set(v) <= set(DONATION_COLUMNS) for v in values)
    back = store.records_from_keyed(pairs).collect()
    assert row_multiset(back) == row_multiset(df.collect())
    via_store = store.read_store(spark, path, format="keyed").collect()
    assert row_multiset(via_store) == row_multiset(df.collect())
    assert all(r["key"] == json.loads(r["value"])["donation_id"] for r in pairs.collect())


@pytest.mark.parametrize("tables_dir", TABLES)
def test_store_round_trip_and_profile(spark, tables_dir, scratch):
    df = records(spark, tables_dir)
    path = str(scratch / "store")
    store.write_store(df.repartition(3), path)
    with pytest.raises(Exception):
        store.write_store(df, path)
    back = store.read_store(spark, path)
    assert back.schema == df.schema
    assert row_multiset(back.collect()) == row_multiset(df.collect())
    assert row_multiset(store.read_store(spark, path + "/*.parquet").collect()) == row_multiset(
        df.collect())
    profile = store.store_profile(spark, path).collect()
    assert sum(r["records"] for r in profile) == df.count()
    assert {r["schema"] for r in profile} == {
        "donation_id:string,project_id:string,donor_city:string,donor_state:string,"
        "donate_by_teacher:string,donate_timestamp:string,dollar_amount:decimal(18,2),"
        "support:decimal(18,2),total:decimal(18,2)"
    }


@pytest.mark.parametrize("tables_dir", TABLES)
def test_approx_median_rank_error(spark, tables_dir):
    from donorlens.operators import aggregates

    df = records(spark, tables_dir)
    got = {r["state"]: r for r in aggregates.approx_median_by_state(df).collect()}
    totals: dict[str, list] = {}
    for r in df.collect():
        if r["donor_state"]:
            totals.setdefault(r["donor_state"], []).append(float(r["total"]))
    assert set(got) == set(totals)
    for state, values in totals.items():
        n = len(values)
        e = math.ceil(0.01 * n)
        m = got[state]["approx_median"]
        assert got[state]["count"] == n
        assert m in values
        assert sum(v < m for v in values) <= n // 2 + e
        assert sum(v > m for v in values) <= n // 2 + e


@pytest.mark.parametrize("tables_dir", TABLES)
def test_bucket_counts_cover_every_row(spark, tables_dir):
    from donorlens.operators import aggregates
    from donorlens.plans import jobs

    df = records(spark, tables_dir)
    codes = ["CA", "NY", "TX", "SF"]
    grouped = {r["state_bucket"]: r["count"]
               for r in aggregates.count_by_state_bucket(df, codes).collect()}
    observed = {r["state_bucket"]: r["count"]
                for r in jobs.state_bucket_metrics(df, codes).collect()}
    assert grouped == observed
    assert sum(grouped.values()) == df.count()


@pytest.mark.parametrize("tables_dir", TABLES)
def test_city_summaries_roll_up_to_states(spark, tables_dir):
    from donorlens.operators import aggregates

    df = records(spark, tables_dir)
    rolled = {r["state"]: r for r in aggregates.merge_averages(
        aggregates.avg_by_state_city(df), ["state"]).collect()}
    direct = {r["state"]: r for r in aggregates.avg_by_state(df).collect()}
    assert set(rolled) == set(direct)
    for state, row in direct.items():
        assert rolled[state]["count"] == row["count"]
        assert math.isclose(rolled[state]["average"], row["average"], rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("tables_dir", TABLES)
def test_results_do_not_depend_on_input_partitioning(spark, tables_dir):
    from donorlens.operators import aggregates

    df = records(spark, tables_dir)
    shuffled = df.repartition(7, "total").sortWithinPartitions(F.rand(3))
    for build in (aggregates.sum_by_city, aggregates.state_total_summary,
                  aggregates.duplicate_id_report, aggregates.distinct_cities_by_state,
                  lambda d: ordering.top_k_distinct(d, "total"),
                  lambda d: ordering.partitioned_sort(d).drop("position")):
        def key(row):
            return tuple((v is None, "" if v is None else str(v)) for v in row)

        a = sorted((tuple(r) for r in build(df).collect()), key=key)
        b = sorted((tuple(r) for r in build(shuffled).collect()), key=key)
        assert len(a) == len(b)
        for x, y in zip(a, b):
            for u, v in zip(x, y):
                if isinstance(u, float):
                    assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-9)
                else:
                    assert u == v


def test_split_outputs_stay_sorted_when_tasks_spill(spark, scratch):
    """Every output's files, read in name order, follow ``position``."""
    from donorlens.plans import jobs

    rows = spark.range(30_000).select(
        F.format_string("d%06d", "id").alias("donation_id"), F.lit("p").alias("project_id"),
        F.format_string("c%d", F.col("id") * 7 % 500).alias("donor_city"),
        F.element_at(F.array(F.lit("CA"), F.lit("NY"), F.lit("TX"), F.lit("WA")), (F.col("id") % 4 + 1).cast("int")).alias("donor_state"),
        F.lit("f").alias("donate_by_teacher"), F.lit("").alias("donate_timestamp"),
        *[(F.col("id") * 31 % 997).cast("decimal(18,2)").alias(c) for c in ("dollar_amount", "support", "total")],
    )
    assert spark.conf.get("spark.shuffle.spill.numElementsForceSpillThreshold") == "2000"
    reports = [(jobs.sorted_runs_report, "run"), (jobs.partitioned_sort_report, "bucket"), (jobs.grouped_sort_report, "bucket")]
    for k, (report, column) in enumerate(reports):
        out = scratch / str(k)
        result = report(rows, str(out)).orderBy(column, "position").select(column, "donation_id").collect()
        for value in {r[column] for r in result}:
            files = sorted((out / f"{column}={value}").glob("part-*"))
            written = [line.split("\t")[1].split(",")[0] for f in files for line in f.read_text().splitlines()]
            assert written == [r["donation_id"] for r in result if r[column] == value]


def test_profile_lists_files_without_records(spark, scratch):
    path = str(scratch / "store")
    df = spark.createDataFrame([("d1", "p", "c", "CA", "f", "", Decimal("1.00"), Decimal("0.00"), Decimal("1.00"))], store.DONATION_SCHEMA)
    df.write.parquet(path)
    df.where("false").coalesce(1).write.mode("append").parquet(path)
    profile = store.store_profile(spark, path).collect()
    assert sorted(r["records"] for r in profile) == [0] * (len(profile) - 1) + [1]
    assert len(profile) == len(list((scratch / "store").glob("part-*"))) > 1


def test_line_breaks_in_fields_leave_results_whole(spark, scratch, monkeypatch):
    from donorlens.plans import runs

    df = spark.createDataFrame([("d1", "p", "New\nYork", "NY", "f", "", Decimal("1.00"), Decimal("0.00"), Decimal("1.50"))], store.DONATION_SCHEMA)
    df.write.parquet(str(scratch / "donation_records.parquet"))
    assert [tuple(r) for r in runs.run_city_giving_totals(spark, str(scratch)).collect()] == [("NEW\nYORK", Decimal("1.50"))]
    assert runs.run_donation_record_listing(spark, str(scratch)).count() == 1


@pytest.mark.parametrize("job", ["donation_csv_load", "csv_to_city_ranking", "csv_state_summary"])
def test_loads_report_their_counts(spark, scratch, monkeypatch, job):
    from donorlens.plans import jobs, runs

    monkeypatch.setattr(runs, "fresh_folder", lambda _, label: str(scratch / label))
    getattr(runs, f"run_{job}")(spark, TABLES[0])
    counts = jobs.read_load_counts(spark, str(scratch / "store")).first()
    audit = runs.run_donation_csv_load_audit(spark, TABLES[0]).first()
    assert tuple(counts) == tuple(audit)


def test_state_counts_are_metrics_of_group_state(spark, monkeypatch):
    from donorlens.plans import jobs

    groups = []
    original = jobs.Observation
    monkeypatch.setattr(jobs, "Observation", lambda name: groups.append(name) or original(name))
    jobs.state_bucket_metrics(records(spark, TABLES[0]), ["CA"])
    assert groups == ["State"]


def test_exports_refuse_an_existing_folder(spark, scratch):
    df = spark.createDataFrame([("d1", "p", "c", "CA", "f", "", Decimal("1.00"), Decimal("0.00"),
                                 Decimal("1.00"))], store.DONATION_SCHEMA)
    for fmt in ("parquet", "keyed"):
        path = str(scratch / fmt)
        store.write_store(df, path, format=fmt)
        with pytest.raises(Exception):
            store.write_store(df, path, format=fmt)
        assert row_multiset(store.read_store(spark, path, format=fmt).collect()) == row_multiset(
            df.collect())
