"""Counts that a job reports, kept in a small table beside its output."""

from __future__ import annotations

import logging
from dataclasses import asdict

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def counts_path(output_dir: str) -> str:
    """Where the counts of the job that wrote ``output_dir`` are kept."""
    return f"{output_dir.rstrip('/')}-counts"


def report_counts(spark: SparkSession, counts: object, output_dir: str) -> None:
    """Log the whole-number fields of a dataclass and keep them as one row beside the output."""
    values = asdict(counts)
    row = spark.createDataFrame([tuple(values.values())], ", ".join(f"{name} bigint" for name in values))
    row.coalesce(1).write.mode("errorifexists").parquet(counts_path(output_dir))
    log.info("wrote %s: %s", output_dir, counts)
