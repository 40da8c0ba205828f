"""Shared pieces of the corpus operators: the word rule, hashing of words and word
windows, and tables written between the steps of a job.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.session import fresh_folder

# A word is a run of anything but space, tab, line feed, vertical tab, form
# feed and carriage return; ``bytes.split()`` cuts UTF-8 text the same way.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PIECE = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_WINDOW_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers: list[np.ndarray] = []


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words of a text as long; null counts as no text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def written(df: DataFrame, label: str, file_rows: int = 0) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back,
    with at most ``file_rows`` rows a file (0: any number).

    Cuts the lineage: later steps re-read files that every executor can
    reach, so neither a second use nor a lost executor repeats the work.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(address: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds a file or folder, and its path there."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", address))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables() -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, made once per process."""
    if not _powers:
        for base in (_MULTIPLIER, _INVERSE):
            table = np.full(_PIECE + 1, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers


def word_hashes(text: bytes, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word of a UTF-8 text, in order; ``lower`` folds A-Z.

    Long texts are hashed piece by piece, so memory stays small; only a
    single word longer than a piece is hashed at once.
    """
    if len(text) > _PIECE:
        words, start, parts = memoryview(text), 0, []
        while start < len(text):
            end = min(len(text), start + _PIECE)
            while end < len(text) and not _SPACE[text[end]]:
                end += 1
            parts.append(_piece_hashes(words[start:end], lower))
            start = end
        return np.concatenate(parts)
    return _piece_hashes(text, lower)


def _piece_hashes(text: bytes | memoryview, lower: bool) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    power, inverse = _power_tables()
    if len(data) > _PIECE:  # one giant word: extend the tables for this call
        power, inverse = (
            np.multiply.accumulate(np.concatenate(([np.uint64(1)], np.full(len(data), b, np.uint64))))
            for b in (_MULTIPLIER, _INVERSE)
        )
    space = _SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    if not space[0]:
        edge = np.concatenate(([0], edge))
    if not space[-1]:
        edge = np.concatenate((edge, [len(data)]))
    starts, ends = edge[::2], edge[1::2]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * power[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """One hash per run of ``width`` consecutive words, by its first word."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = words[:n] * _WINDOW_VALUES[0]
    for k in range(1, width):
        total += words[k : k + n] * _WINDOW_VALUES[k]
    return mix(total)


def text_bytes(column: pa.Array) -> Iterator[bytes | None]:
    """The UTF-8 bytes of each text of an Arrow string column, null as None."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py()


def id_column(docs: DataFrame) -> Column:
    """``doc_id`` as long."""
    return docs["doc_id"].cast("long").alias("doc_id")


# Largest small side sent to every executor (rows); beyond it the join shuffles.
BROADCAST_ROWS = 100_000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join one row per group to ``rows``; null keys match null keys.

    ``groups`` should be a written table: its rows are counted first, and it is
    broadcast only up to ``BROADCAST_ROWS``.  Larger tables are joined by a
    shuffle, whose skewed partitions adaptive execution splits.
    """
    side = groups.select(
        *[F.col(k).alias(f"_group_{k}") for k in keys], *[c for c in groups.columns if c not in keys]
    )
    matches = [rows[k].eqNullSafe(side[f"_group_{k}"]) for k in keys]
    if groups.count() <= BROADCAST_ROWS:
        side = F.broadcast(side)
    return rows.join(side, matches, "left").drop(*[f"_group_{k}" for k in keys])
