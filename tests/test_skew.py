"""One state holding almost all rows: work stays spread and results stay exact.

The records are made up for the test: 95% of them share one state (and one
city), with repeated totals, the rest spread over a few states.
"""

from __future__ import annotations

import statistics
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from donorlens.functions.hashing import hash_bucket
from donorlens.operators import aggregates, ordering
from donorlens.operators.positions import sorted_and_frozen
from donorlens.schema import DONATION_COLUMNS, DONATION_SCHEMA

N = 20000


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(N):
        hot = i % 20 != 0
        state = "CA" if hot else ["NY", "TX", "ca", "WA"][i % 4]
        city = "Lake Oriana" if hot else f"City {i % 13}"
        total = Decimal(i % 997) / 4 + Decimal("0.25") * (i % 3)
        rows.append((f"id{i % 15000:05d}", "p", city, state, "f", "", total, Decimal(0), total))
    return spark.createDataFrame(rows, DONATION_SCHEMA).repartition(8).cache()


def test_range_sort_spreads_the_hot_state(skewed):
    labelled = skewed.select(hash_bucket("donor_state", 3).alias("bucket"), *DONATION_COLUMNS)
    order = [F.col("bucket")] + ordering.state_city_total_order()
    frozen = sorted_and_frozen(labelled, order, partitions=8)
    sizes = [r["n"] for r in frozen.groupBy(F.spark_partition_id().alias("p"))
             .agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(sizes) == N
    assert max(sizes) < 0.3 * N


def test_median_and_spread_exact_under_skew(skewed):
    got = {r["state"]: r for r in aggregates.state_total_summary(skewed).collect()}
    by_state: dict[str, list] = {}
    for r in skewed.collect():
        by_state.setdefault(r["donor_state"], []).append(float(r["total"]))
    for state, values in by_state.items():
        assert got[state]["count"] == len(values)
        assert got[state]["median"] == statistics.median(values)
        assert abs(got[state]["std_dev"] - statistics.pstdev(values)) < 1e-9


def test_state_numbering_exact_under_skew(skewed):
    out = ordering.grouped_sort(skewed).collect()
    per_state: dict[str, list] = {}
    for r in out:
        per_state.setdefault(r["donor_state"], []).append(r)
    for rows in per_state.values():
        rows.sort(key=lambda r: r["state_position"])
        assert [r["state_position"] for r in rows] == list(range(1, len(rows) + 1))
        keys = [(r["donor_city"].lower(), -r["total"]) for r in rows]
        assert keys == sorted(keys)


def test_copies_of_one_row_split_across_sort_partitions(spark):
    # made-up rows: a third of them are copies of one record
    copy = ("dup", "p", "Lake Oriana", "CA", "f", "", Decimal("25.00"), Decimal(0), Decimal("25.00"))
    rows = [copy] * 6000 + [
        (f"id{i}", "p", f"City {i % 50}", "NY", "f", "", Decimal(i % 300), Decimal(0), Decimal(i % 300))
        for i in range(12000)
    ]
    df = spark.createDataFrame(rows, DONATION_SCHEMA).repartition(8)
    frozen = sorted_and_frozen(df, ordering.state_city_total_order(), partitions=8)
    sizes = [r["n"] for r in frozen.groupBy(F.spark_partition_id().alias("p"))
             .agg(F.count(F.lit(1)).alias("n")).collect()]
    assert sum(sizes) == len(rows)
    assert max(sizes) < 0.3 * len(rows)
    out = ordering.total_order_sort(df).orderBy("position").collect()
    assert [r["position"] for r in out] == list(range(1, len(rows) + 1))
    assert sum(1 for r in out if r["donation_id"] == "dup") == 6000
