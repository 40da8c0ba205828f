"""State validation: bucket a state code as a listed code, `unknown` or `Null or Empty`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The state-count job's own list of 50 codes, as it has always been used:
# it holds "SF" where "SD" would be, and lacks "DC".
DEFAULT_STATE_CODES = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA", "HI", "ID", "IL", "IN",
    "IA", "KS", "KY", "LA", "ME", "MD", "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV",
    "NH", "NJ", "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC", "SF", "TN",
    "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
)

UNKNOWN = "unknown"
NULL_OR_EMPTY = "Null or Empty"


def state_bucket(state: Column | str, known_codes: Iterable[str]) -> Column:
    """The state itself if it is exactly a known code; `unknown` for other
    non-empty text (a lone space is content); `Null or Empty` otherwise."""
    col = F.col(state) if isinstance(state, str) else state
    codes = sorted(set(known_codes))
    return (
        F.when(col.isin(codes), col)
        .when(col.isNotNull() & (col != ""), F.lit(UNKNOWN))
        .otherwise(F.lit(NULL_OR_EMPTY))
    )


def listed_codes(state_codes: DataFrame, list_column: str = "in_default_list") -> list[str]:
    """The codes flagged in ``list_column`` of a state-code table.

    The table lists US state, district and territory codes, a few dozen rows
    that do not grow with the data, so it is read to the driver.
    """
    rows = state_codes.where(F.col(list_column)).select("code").collect()
    return sorted(r["code"] for r in rows)
