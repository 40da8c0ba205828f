"""Plan checks: filters reach the Parquet scan, only needed columns are read,
no operator runs Python per row, and nothing funnels unbounded data into a
single partition."""

from __future__ import annotations

import pytest

from conftest import table_dirs
from donorlens.operators import aggregates, filters, ordering
from donorlens.plans import runs
from donorlens.schema import DONATION_COLUMNS, read_table
from donorlens.sources import csv_lines

PYTHON_EXECS = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def records(spark):
    return read_table(spark, table_dirs()[0], "donation_records").select(*DONATION_COLUMNS)


def test_city_filter_and_columns_reach_the_scan(records):
    plan = plan_text(aggregates.sum_by_city(records))
    assert "PushedFilters: [Not(EqualNullSafe(donate_by_teacher,t)), IsNotNull(donor_city)" in plan
    assert "ReadSchema: struct<donor_city:string,donate_by_teacher:string,total:decimal(18,2)>" in plan


def test_state_filter_and_columns_reach_the_scan(records):
    plan = plan_text(aggregates.avg_by_state(records))
    assert "PushedFilters: [IsNotNull(donor_state), Not(EqualTo(donor_state,))]" in plan
    assert "ReadSchema: struct<donor_state:string,total:decimal(18,2)>" in plan


def test_median_never_windows_over_a_whole_state(records):
    plan = plan_text(aggregates.state_total_summary(records))
    # the row-level running count is partitioned by (sort partition, state);
    # only the small per-(partition, state) table is windowed by state
    assert "windowspecdefinition(_pos_pid" in plan
    assert "Scan ExistingRDD[state" in plan
    assert "partial_first" in plan


@pytest.mark.parametrize("build", [
    lambda r: aggregates.sum_by_city(r),
    lambda r: aggregates.state_total_summary(r),
    lambda r: aggregates.duplicate_id_report(r),
    lambda r: aggregates.count_by_state_bucket(r, ["CA", "NY"]),
    lambda r: aggregates.approx_median_by_state(r),
    lambda r: filters.keyed_sample(r, 5, "s"),
    lambda r: ordering.top_k_distinct(r, "dollar_amount"),
    lambda r: aggregates.distinct_cities_by_state(r),
    lambda r: aggregates.project_giving_summary(r),
    lambda r: ordering.city_ranking_by_state(r),
    lambda r: ordering.grouped_sort(r),
])
def test_no_python_and_no_unbounded_single_partition(records, build):
    plan = plan_text(build(records))
    assert not any(name in plan for name in PYTHON_EXECS)
    if "SinglePartition" in plan:
        # only the top-k result (at most k rows) may be gathered in one place
        assert "In(dollar_amount," in plan


def test_top_k_values_filter_the_scan(records):
    plan = plan_text(ordering.top_k_distinct(records, "dollar_amount"))
    assert "PushedFilters: [In(dollar_amount, [" in plan
    assert "BroadcastExchange" not in plan


def test_csv_parse_is_one_codegen_stage(spark):
    lines = read_table(spark, table_dirs()[0], "donation_csv_lines")
    plan = plan_text(csv_lines.rejected_lines(lines))
    assert "Exchange" not in plan
    assert not any(name in plan for name in PYTHON_EXECS)
    # the parse is passed through a generator, so the filter on `accepted`
    # does not split each line again
    assert "Generate inline" in plan
    assert not any("Filter" in line and "split(" in line for line in plan.splitlines())


def test_global_sort_uses_range_partitioning(spark):
    records = read_table(spark, table_dirs()[0], "donation_records")
    ordered = records.orderBy(*ordering.state_city_total_order())
    assert "rangepartitioning" in plan_text(ordered)


def test_sorted_outputs_number_rows_without_single_partition_data(spark):
    out = runs.run_state_partitioned_sort(spark, table_dirs()[0])
    plan = plan_text(out)
    assert not any(name in plan for name in PYTHON_EXECS)
    # the only broadcast is the per-partition offset table
    assert plan.count("BroadcastExchange") == 1
    assert "SinglePartition" not in plan
