"""Streaming jobs: incremental loading and running aggregates over arriving export files."""

from donorlens.streaming.export_stream import (
    accepted_stream,
    export_line_stream,
    read_load_counts,
    read_loaded_store,
    read_running_result,
    read_running_top_k,
    start_incremental_load,
    start_running_aggregate,
    start_running_top_k,
)

__all__ = [
    "accepted_stream",
    "export_line_stream",
    "read_load_counts",
    "read_loaded_store",
    "read_running_result",
    "read_running_top_k",
    "start_incremental_load",
    "start_running_aggregate",
    "start_running_top_k",
]
