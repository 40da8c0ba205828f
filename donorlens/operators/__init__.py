"""DataFrame operators: filters, sampling, aggregates, sorts and top-k."""

from donorlens.operators.aggregates import (
    approx_median_by_state,
    avg_by_state,
    avg_by_state_city,
    count_by_state_bucket,
    distinct_cities_by_state,
    duplicate_id_report,
    exact_median,
    median_by_state,
    median_stddev_by_state,
    merge_averages,
    observe_state_buckets,
    project_giving_summary,
    state_min_max_count,
    state_total_summary,
    stddev_by_state,
    sum_by_city,
    with_state_bucket,
)
from donorlens.operators.filters import (
    has_state,
    keyed_sample,
    non_teacher_with_city,
    project_measure,
    random_sample,
)
from donorlens.operators.ordering import (
    city_ranking_by_state,
    grouped_sort,
    partitioned_sort,
    rank_descending,
    sorted_runs,
    state_city_total_order,
    top_k_distinct,
    total_order_sort,
)
from donorlens.operators.positions import number_rows, number_rows_within, sorted_and_frozen

__all__ = [
    "city_ranking_by_state",
    "approx_median_by_state",
    "avg_by_state",
    "avg_by_state_city",
    "count_by_state_bucket",
    "distinct_cities_by_state",
    "duplicate_id_report",
    "exact_median",
    "grouped_sort",
    "has_state",
    "keyed_sample",
    "median_by_state",
    "median_stddev_by_state",
    "merge_averages",
    "non_teacher_with_city",
    "number_rows",
    "number_rows_within",
    "observe_state_buckets",
    "partitioned_sort",
    "project_giving_summary",
    "project_measure",
    "random_sample",
    "rank_descending",
    "sorted_and_frozen",
    "sorted_runs",
    "state_city_total_order",
    "state_min_max_count",
    "state_total_summary",
    "stddev_by_state",
    "sum_by_city",
    "top_k_distinct",
    "total_order_sort",
    "with_state_bucket",
]
