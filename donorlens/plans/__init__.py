"""End-to-end jobs that chain loads, operators and report writers."""

from donorlens.plans.jobs import (
    LoadCounts,
    city_giving_ranking,
    city_giving_totals,
    city_totals_ranked,
    csv_state_summary,
    csv_to_city_ranking,
    grouped_sort_report,
    load_csv_lines,
    load_with_state_counters,
    partitioned_sort_report,
    read_load_counts,
    sample_listing,
    sorted_report,
    sorted_runs_report,
    state_average_report,
    state_bucket_metrics,
    state_spread_report,
    top_five_listing,
)

__all__ = [
    "LoadCounts",
    "city_giving_ranking",
    "city_giving_totals",
    "city_totals_ranked",
    "csv_state_summary",
    "csv_to_city_ranking",
    "grouped_sort_report",
    "load_csv_lines",
    "load_with_state_counters",
    "partitioned_sort_report",
    "read_load_counts",
    "sample_listing",
    "sorted_report",
    "sorted_runs_report",
    "state_average_report",
    "state_bucket_metrics",
    "state_spread_report",
    "top_five_listing",
]
