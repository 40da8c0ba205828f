"""Text expressions: CSV field splitting, money parsing and record rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from donorlens.schema import MONEY

# A plain or exponent-form decimal number: optional sign, digits with an
# optional point, optional exponent.  Anything else (empty, "$5", "NaN",
# "1,5") is not a number.  \A and \z anchor the whole text, so not even a
# trailing line break passes.
DECIMAL_NUMBER_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(line: Column | str) -> Column:
    """Delete every double quote character."""
    return F.translate(_col(line), '"', "")


def csv_fields(line: Column | str) -> Column:
    """Quote-free line split on every comma, keeping empty fields."""
    return F.split(strip_quotes(line), ",", -1)


def decimal_text(text: Column | str) -> Column:
    """The text with surrounding spaces trimmed if it is a decimal number, else null."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_NUMBER_PATTERN), trimmed)


# A number whose digits are all zeros, whatever its exponent.
ZERO_NUMBER_PATTERN = r"\A[+-]?(0+[.]?0*|[.]0+)([eE][+-]?[0-9]+)?\z"


def parse_money(text: Column | str) -> Column:
    """Read a decimal number as money, rounded half-up to cents; null if not a number.

    A number too large for decimal(18,2) is also null.  Zero is read as zero
    whatever its exponent: Spark's decimal cast gives up on forms such as
    ``0E40``.
    """
    number = decimal_text(text)
    return F.when(number.rlike(ZERO_NUMBER_PATTERN), F.lit(0).cast(MONEY)).otherwise(
        number.try_cast(MONEY)
    )


def java_double_text(amount: Column | str) -> Column:
    """An amount printed as a JVM double: ``25.0``, ``5.75``, ``1.2345678E7``."""
    return _col(amount).cast("double").cast("string")


def listing_line(prefix: str = "") -> Column:
    """Render a record as ``id,[project,city,state,teacher,timestamp,amount,support,total]``.

    Null text prints as empty.
    """
    def txt(name: str) -> Column:
        return F.coalesce(F.col(f"{prefix}{name}"), F.lit(""))

    inner = F.concat_ws(
        ",",
        txt("project_id"),
        txt("donor_city"),
        txt("donor_state"),
        txt("donate_by_teacher"),
        txt("donate_timestamp"),
        java_double_text(f"{prefix}dollar_amount"),
        java_double_text(f"{prefix}support"),
        java_double_text(f"{prefix}total"),
    )
    return F.concat(txt("donation_id"), F.lit(",["), inner, F.lit("]"))


def sort_key_text() -> Column:
    """The sort key of a record as ``[state:S, city:C, total:T]``."""
    return F.concat(
        F.lit("[state:"),
        F.coalesce(F.col("donor_state"), F.lit("")),
        F.lit(", city:"),
        F.coalesce(F.col("donor_city"), F.lit("")),
        F.lit(", total:"),
        java_double_text("total"),
        F.lit("]"),
    )
