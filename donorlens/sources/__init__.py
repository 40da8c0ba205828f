"""Sources and sinks: raw CSV export lines, key/number text, the typed store and text reports."""

from donorlens.sources.csv_lines import (
    LOAD_AUDIT_SQL,
    EXPORT_FILE_AUDIT_SQL,
    REJECTED_LINES_SQL,
    ACCEPTED_ROWS_SQL,
    accepted_rows,
    export_file_audit,
    load_audit,
    parse_export_lines,
    read_donation_csv,
    read_export_files,
    rejected_lines,
    state_buckets_by_file,
)
from donorlens.sources.kv_text import parse_kv_lines, read_kv_text
from donorlens.sources.store import (
    read_store,
    read_keyed_export,
    store_profile,
    write_keyed_export,
    write_store,
)
from donorlens.sources.reports import record_lines, write_text_report

__all__ = [
    "ACCEPTED_ROWS_SQL",
    "EXPORT_FILE_AUDIT_SQL",
    "LOAD_AUDIT_SQL",
    "REJECTED_LINES_SQL",
    "accepted_rows",
    "export_file_audit",
    "load_audit",
    "parse_export_lines",
    "parse_kv_lines",
    "record_lines",
    "read_donation_csv",
    "read_export_files",
    "read_keyed_export",
    "read_kv_text",
    "read_store",
    "rejected_lines",
    "state_buckets_by_file",
    "store_profile",
    "write_keyed_export",
    "write_store",
    "write_text_report",
]
