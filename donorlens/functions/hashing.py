"""Hash expressions: the JVM string hash used to route states, and keyed sampling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = 4294967296
_TWO_POW_31 = 2147483648


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unsigned_string_hash(text: Column | str) -> Column:
    """``String.hashCode`` of the text as an unsigned 32-bit value in a long.

    The hash runs over UTF-16 code units: h = 31 * h + unit, wrapped to 32
    bits.  The units are read four hex digits at a time from the UTF-16BE
    encoding, and the wrap is a ``pmod`` at every step so a long never
    overflows.
    """
    units = F.hex(F.encode(_col(text), "UTF-16BE"))
    n_units = (F.length(units) / 4).cast("int")

    def step(h: Column, i: Column) -> Column:
        unit = F.conv(units.substr(i * 4 + 1, F.lit(4)), 16, 10).cast("long")
        return F.pmod(h * 31 + unit, F.lit(_TWO_POW_32))

    folded = F.aggregate(F.sequence(F.lit(0), n_units - 1), F.lit(0).cast("long"), step)
    return F.when(n_units > 0, folded).otherwise(F.lit(0).cast("long"))


def java_string_hash(text: Column | str) -> Column:
    """``String.hashCode`` of the text as a signed 32-bit integer."""
    h = _unsigned_string_hash(text)
    return F.when(h >= _TWO_POW_31, h - _TWO_POW_32).otherwise(h).cast("int")


def hash_bucket(text: Column | str, n: int) -> Column:
    """``(hashCode & 0x7fffffff) % n``: the output a text key is routed to."""
    h = _unsigned_string_hash(text)
    return F.pmod(h, F.lit(_TWO_POW_31)).__mod__(F.lit(n)).cast("int")


def keyed_sample_hash(key: Column | str, seed: str) -> Column:
    """First 8 hex digits of md5(seed + ':' + key) as an unsigned 32-bit number."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(key)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def keyed_sample_threshold(percent: float) -> float:
    """Rows whose keyed hash is below this value are kept."""
    return float(percent) / 100.0 * _TWO_POW_32
