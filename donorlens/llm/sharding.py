"""A reproducible global shuffle of documents into shards.

Documents are numbered from 0 in the order of their ids.  A keyed Feistel
network permutes those numbers, and the permuted number ``p`` alone says where
a document goes: shard ``p % shards``, slot ``p // shards``.  The permutation
can be inverted, so the document at any shard and slot is found by arithmetic,
with no lookup table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.common import id_column, read_documents, written

SHARDS = 16
SEED = 2024
ROUNDS = 6


def _half_bits(count: int) -> int:
    """Bits of each half of the Feistel block that covers numbers below ``count``."""
    return max(1, (max(count - 1, 1).bit_length() + 1) // 2)


def _round_value(half: np.ndarray, seed: int, turn: int, bits: int) -> np.ndarray:
    key = np.uint64((seed * 0x9E3779B97F4A7C15 + (turn + 1) * 0xD1B54A32D192ED03) % (1 << 64))
    h = (half + key) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return (h ^ (h >> np.uint64(32))) & np.uint64((1 << bits) - 1)


def _block(x: np.ndarray, seed: int, bits: int, inverse: bool) -> np.ndarray:
    left, right = x >> np.uint64(bits), x & np.uint64((1 << bits) - 1)
    for turn in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
        if inverse:
            left, right = right ^ _round_value(left, seed, turn, bits), left
        else:
            left, right = right, left ^ _round_value(right, seed, turn, bits)
    return (left << np.uint64(bits)) | right


def permute(numbers: np.ndarray, count: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """Permute numbers of ``range(count)``; ``inverse`` undoes it.

    The Feistel block covers up to four times ``count``.  A value that falls
    outside the range walks along its cycle until it is back inside, which
    keeps the map one to one on the range.
    """
    bits = _half_bits(count)
    out = _block(np.asarray(numbers, dtype=np.uint64), seed, bits, inverse)
    outside = np.flatnonzero(out >= count)
    while len(outside):
        out[outside] = _block(out[outside], seed, bits, inverse)
        outside = outside[out[outside] >= count]
    return out.astype(np.int64)


def row_at(shard: int, slot: int, shards: int, count: int, seed: int = SEED) -> int:
    """The number, in id order, of the document at a shard's slot."""
    return int(permute(np.array([slot * shards + shard]), count, seed, inverse=True)[0])


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``row_number`` from 0 along ``order``, nulls first.

    One range sort writes the rows; their partitions' sizes then give each
    partition's first number, so no task sees more than its own partition
    (plus one row per partition for the offsets).
    """
    keys = [*order, "_tie"]
    ranged = (
        rows.withColumn("_tie", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_place", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    )
    kept = written(ranged.drop("_tie"), "numbered-rows")
    sizes = kept.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return kept.join(offsets, "_part").select(
        *rows.columns, (F.col("_before") + F.col("_place")).alias("row_number")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Shard and slot of every document, with its size and a checksum of its text.

    Shard sizes differ by one row at most and slots are gapless from 0.  The
    same ids, seed and shard count always give the same places.  A null text
    has the size of an empty one; a null id is numbered first; repeated ids
    get a place each, whichever comes first; no rows give no rows.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    text = F.coalesce(docs["text"], F.lit(""))
    rows = docs.select(
        id_column(docs),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "utf-8")).alias("text_crc32"),
    )
    ordered = numbered(rows, "doc_id", "text_crc32")
    count = ordered.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), count, seed))

    return ordered.withColumn("place", place("row_number")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write the documents to ``path``, one folder per shard, in slot order.

    ``doc_id`` must be unique here, since texts are joined to places by id.
    """
    places = shard_documents(docs, shards, seed).select("doc_id", "shard", "slot")
    kept = docs.select("doc_id", *[c for c in docs.columns if c not in ("doc_id", "shard", "slot")])
    ordered = kept.join(places, "doc_id").repartitionByRange("shard", "slot")
    ordered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt into 16 shards."""
    return shard_documents(read_documents(spark, tables_dir))
