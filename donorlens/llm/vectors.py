"""Embeddings as whole numbers, and small per-task results combined over the cluster."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import written

# A component c becomes floor(STEPS * c): sums and products are exact, whatever their order.
STEPS = 256
FAN_IN = 16


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``embeddings`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with a usable ``embedding``, and it as whole numbers in ``x``.

    A null or empty vector, or one with a null or non-finite component, is left out.  So
    are vectors of another length than most have (of equally many, the longest).
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    usable = embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(F.count(F.lit(1)).alias("n"))
    most = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if most is not None:
        usable = usable.where(F.size("embedding") == most["length"])
    return usable.withColumn("x", F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long")))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as one matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.empty((0, 0))


def combined(parts: DataFrame, merge: Callable[[pa.Table], pa.RecordBatch], label: str) -> dict:
    """The one row left when rows are merged in groups, again and again.

    Each task of a level merges at most a few times ``FAN_IN`` rows, so neither a task nor the driver
    receives a part from every task of a large job.
    """

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if held:
            yield merge(pa.Table.from_batches(held))

    parts = written(parts, label)
    while (n := parts.count()) > 1:
        parts = written(parts.repartition(-(-n // FAN_IN)).mapInArrow(reduce, parts.schema), label)
    return parts.first().asDict()
