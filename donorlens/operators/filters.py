"""Row filters and sampling over donation records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.hashing import keyed_sample_hash, keyed_sample_threshold


def non_teacher_with_city(df: DataFrame) -> DataFrame:
    """Keep gifts not made by a teacher that name a city.

    Only a flag of exactly ``t`` marks a teacher, so ``T``, ``true``, empty and
    null pass; a null or empty city is dropped.  Both tests reach the Parquet
    scan as pushed filters.
    """
    return df.where(
        ~F.col("donate_by_teacher").eqNullSafe("t")
        & F.col("donor_city").isNotNull()
        & (F.col("donor_city") != "")
    )


def has_state(df: DataFrame) -> DataFrame:
    """Keep rows whose state is neither null nor empty; nothing is trimmed or validated."""
    return df.where(F.col("donor_state").isNotNull() & (F.col("donor_state") != ""))


def project_measure(df: DataFrame, keys: dict[str, Column | str],
                    measure: str = "total") -> DataFrame:
    """Narrow records to named key expressions and one amount, e.g.
    ``{"city": F.upper("donor_city")}`` or ``{"state": "donor_state"}``."""
    cols = [(F.col(e) if isinstance(e, str) else e).alias(name) for name, e in keys.items()]
    return df.select(*cols, F.col(measure))


def sample_fraction(percent: float) -> float:
    """A percent (0.5 means 0.5%) as a keep probability clamped to [0, 1]."""
    return min(1.0, max(0.0, float(percent) / 100.0))


def random_sample(df: DataFrame, percent: float, seed: int | str | None = None,
                  key: str | None = None) -> DataFrame:
    """Keep each row independently with probability ``percent / 100``.

    A Bernoulli sample inside each scan task: no shuffle, and repeated rows
    are kept or dropped one by one.  Without ``seed`` runs differ.  With
    ``key``, the sample is the repeatable keyed sample of that column
    instead (see ``keyed_sample``), drawn with ``seed`` as text.
    """
    if key is not None:
        return keyed_sample(df, percent, "" if seed is None else str(seed), key)
    q = sample_fraction(percent)
    if q <= 0.0:
        return df.limit(0)
    if q >= 1.0:
        return df
    return df.sample(withReplacement=False, fraction=q, seed=seed)


def keyed_sample(df: DataFrame, percent: float, seed: str, key: str = "donation_id") -> DataFrame:
    """Repeatable sample: keep a row when md5(seed:key) falls below the percent.

    All rows of one key are kept or dropped together, so the sample of a
    store is the same on every run and on any partitioning.
    """
    return df.where(keyed_sample_hash(key, seed) < F.lit(keyed_sample_threshold(percent)))
