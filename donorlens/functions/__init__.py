"""Column expressions shared by the operators; all are Spark built-ins."""

from donorlens.functions.hashing import (
    java_string_hash,
    hash_bucket,
    keyed_sample_hash,
)
from donorlens.functions.text import (
    csv_fields,
    decimal_text,
    java_double_text,
    listing_line,
    parse_money,
    sort_key_text,
    strip_quotes,
)
from donorlens.functions.states import state_bucket

__all__ = [
    "csv_fields",
    "decimal_text",
    "hash_bucket",
    "java_double_text",
    "java_string_hash",
    "keyed_sample_hash",
    "listing_line",
    "parse_money",
    "sort_key_text",
    "state_bucket",
    "strip_quotes",
]
