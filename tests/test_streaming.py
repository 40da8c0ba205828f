"""Streaming jobs over export files that arrive in a landing folder.

The export lines are made up for the test.  Files arrive in two legs with a
stop in between; the second leg brings a late file (older modification time
than files already loaded).  After both legs the results must equal the
batch results over all lines, and a restart with nothing new changes nothing.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from donorlens.operators import aggregates
from donorlens.schema import DONATION_COLUMNS
from donorlens.sources import csv_lines
from donorlens.streaming import export_stream as es

HEADER = "donation_id,project_id,c2,c3,donor_city,donor_state,c6,teacher,ts,amount,support,total"


def export_file(prefix: str, n: int) -> list[str]:
    lines = [HEADER]
    for i in range(n):
        city = ["Albany", "albany", "Fresno", ""][i % 4]
        state = ["NY", "CA", "ca", ""][i % 4]
        teacher = ["t", "f", "T", ""][i % 4]
        amount = f"{(i * 37) % 500}.{i % 100:02d}"
        lines.append(f"{prefix}{i:04d},p{i % 7},,,{city},{state},,{teacher},2018-01-01,"
                     f"{amount},1.00,{amount}")
    lines.append("")
    lines.append(f"{prefix}bad,p,too,short")
    return lines


FILES = {
    "a.csv": (export_file("a", 40), 1_600_000_000),
    "b.csv": (export_file("b", 25), 1_600_100_000),
    "late.csv": (export_file("c", 30), 1_500_000_000),
}


def arrive(landing, names):
    landing.mkdir(exist_ok=True)
    for name in names:
        lines, mtime = FILES[name]
        path = landing / name
        path.write_text("\n".join(lines) + "\n")
        os.utime(path, (mtime, mtime))


@pytest.fixture()
def all_lines(spark):
    rows = [(name, line) for name, (lines, _) in FILES.items() for line in lines]
    return spark.createDataFrame(rows, "export_file string, line string")


def run_legs(spark, tmp_path, start):
    landing = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    for names in (["a.csv", "b.csv"], ["late.csv"], []):
        arrive(landing, names)
        start(es.export_line_stream(spark, str(landing), files_per_batch=1), checkpoint)\
            .awaitTermination()


def rows(df, columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_incremental_load_resumes_without_loss_or_repeats(spark, tmp_path, all_lines):
    store_dir, audit_dir = str(tmp_path / "store"), str(tmp_path / "audit")
    run_legs(spark, tmp_path,
             lambda lines, ckpt: es.start_incremental_load(lines, store_dir, audit_dir, ckpt))
    loaded = es.read_loaded_store(spark, store_dir)
    expected = csv_lines.accepted_rows(all_lines)
    assert rows(loaded, DONATION_COLUMNS) == rows(expected, DONATION_COLUMNS)
    counts = es.read_load_counts(spark, audit_dir).collect()[0]
    audit = csv_lines.load_audit(all_lines).collect()[0]
    assert (counts["processed"], counts["errors"]) == (audit["processed"], audit["errors"])


@pytest.mark.parametrize("aggregate,columns", [
    (aggregates.sum_by_city, ["city", "total"]),
    (aggregates.avg_by_state, ["state", "average", "count"]),
])
def test_running_aggregates_equal_batch(spark, tmp_path, all_lines, aggregate, columns):
    result_dir = str(tmp_path / "result")
    run_legs(spark, tmp_path,
             lambda lines, ckpt: es.start_running_aggregate(lines, aggregate, result_dir, ckpt,
                                                            state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    got = es.read_running_result(spark, result_dir)
    expected = aggregate(csv_lines.accepted_rows(all_lines))
    assert rows(got, columns) == rows(expected, columns)


def test_running_top_five_equals_batch(spark, tmp_path, all_lines):
    from donorlens.operators.ordering import top_k_distinct

    state_dir = str(tmp_path / "top")
    run_legs(spark, tmp_path,
             lambda lines, ckpt: es.start_running_top_k(lines, "dollar_amount", state_dir, ckpt))
    got = es.read_running_top_k(spark, state_dir)
    expected = top_k_distinct(csv_lines.accepted_rows(all_lines), "dollar_amount", 5)
    columns = ["position", *DONATION_COLUMNS]
    assert rows(got, columns) == rows(expected, columns)
    assert [r["dollar_amount"] for r in got.orderBy("position").collect()] == sorted(
        {Decimal(r["dollar_amount"]) for r in expected.collect()})


def test_batch_failing_after_its_store_write_is_replayed_once(spark, tmp_path, all_lines,
                                                              monkeypatch):
    from pyspark.errors import StreamingQueryException
    from pyspark.sql import SparkSession

    store_dir, audit_dir = str(tmp_path / "store"), str(tmp_path / "audit")
    landing = tmp_path / "landing"
    checkpoint = str(tmp_path / "checkpoint")
    arrive(landing, ["a.csv", "b.csv", "late.csv"])

    # The first attempt at recording a batch's counts fails, after the batch
    # already wrote its rows to the store.
    original = SparkSession.createDataFrame
    calls = {"n": 0}

    def failing_once(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("simulated crash after the store write")
        return original(self, *args, **kwargs)

    monkeypatch.setattr(SparkSession, "createDataFrame", failing_once)
    query = es.start_incremental_load(es.export_line_stream(spark, str(landing), 1),
                                      store_dir, audit_dir, checkpoint)
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    monkeypatch.setattr(SparkSession, "createDataFrame", original)

    es.start_incremental_load(es.export_line_stream(spark, str(landing), 1),
                              store_dir, audit_dir, checkpoint).awaitTermination()
    loaded = es.read_loaded_store(spark, store_dir)
    expected = csv_lines.accepted_rows(all_lines)
    assert rows(loaded, DONATION_COLUMNS) == rows(expected, DONATION_COLUMNS)
    counts = es.read_load_counts(spark, audit_dir).collect()[0]
    audit = csv_lines.load_audit(all_lines).collect()[0]
    assert (counts["processed"], counts["errors"]) == (audit["processed"], audit["errors"])


def test_continuous_trigger_loads_files_as_they_come(spark, tmp_path, all_lines):
    store_dir, audit_dir = str(tmp_path / "store"), str(tmp_path / "audit")
    landing = tmp_path / "landing"
    arrive(landing, ["a.csv"])
    query = es.start_incremental_load(es.export_line_stream(spark, str(landing), 1), store_dir,
                                      audit_dir, str(tmp_path / "checkpoint"),
                                      available_now=False, interval="1 second")
    try:
        query.processAllAvailable()
        arrive(landing, ["b.csv", "late.csv"])
        query.processAllAvailable()
    finally:
        query.stop()
    loaded = es.read_loaded_store(spark, store_dir)
    expected = csv_lines.accepted_rows(all_lines)
    assert rows(loaded, DONATION_COLUMNS) == rows(expected, DONATION_COLUMNS)
