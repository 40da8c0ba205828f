"""Packing documents into token sequences of one length, with a proof of quality.

Pieces are dealt into groups and each group is packed by best-fit decreasing.
Dual-feasible functions give a lower bound on the number of sequences a group
needs; a group that meets its bound is finished.  The sequences with room left
in the other groups give back their documents, which are dealt into fewer
groups and packed again, as long as that saves sequences, a few times at most.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import id_column, read_documents, written
from donorlens.llm.token_ids import encoder, tokenizer_path

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 50_000
ROUNDS = 4

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
PLACED = "sequence_id long, offset long, loose boolean"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """Each document's ids with the end id, cut into pieces of at most ``capacity``.

    Only longer documents are cut; their first piece takes the remainder, all
    others are full.  ``ids`` holds the piece's little-endian 32-bit ids if asked for.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    part = ids[4 * a : 4 * b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(part), part if with_ids else None))
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(id_column(docs), "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: bin and offset of each length, and the fill of each bin.

    Open bins are stacked by the room they have left; the bits of ``rooms``
    mark the stacks in use, so the tightest fit is the lowest bit at or above
    the length.
    """
    bins, offsets, fills = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = stacks[room].pop()
            if not stacks[room]:
                rooms &= ~(1 << room)
        else:
            room, place = capacity, len(fills)
            fills.append(0)
        bins[i], offsets[i] = place, fills[place]
        fills[place] += length
        left = room - length
        if left:
            stacks[left].append(place)
            rooms |= 1 << left
    return bins, offsets, np.array(fills, np.int64)


def bins_needed(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs.

    Each function used maps lengths so that what fits in one bin still does.
    The first family rounds lengths near the capacity up and short ones to
    nothing; the second rounds to multiples of capacity/k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1, dtype=np.int64)
    best = -(-int(counts @ size) // capacity)
    tail = np.cumsum(counts[::-1])[::-1]
    weight = np.concatenate(([0], np.cumsum(counts * size)))
    for short in range(1, capacity // 2 + 1):
        big = int(tail[capacity - short + 1])
        middle = int(weight[capacity - short + 1] - weight[short])
        best = max(best, big - (-middle // capacity))
    for k in range(1, 41):
        scaled = (k + 1) * size
        value = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ value) // (capacity * k)))
    return best


def _packed(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Deal the pieces evenly into groups and pack each."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["length"].to_numpy()
        bins, offsets, fills = best_fit(lengths, capacity)
        proved = len(fills) == bins_needed(lengths, capacity)
        first = (turn << 56) | (int(frame["_group"].iloc[0]) << 28)
        return frame.drop(columns="_group").assign(
            sequence_id=first + bins, offset=offsets, loose=(fills[bins] < capacity) & (not proved)
        )

    row = F.monotonically_increasing_id()
    dealt = pieces.withColumn("_group", F.pmod(row + F.shiftright(row, 33) * 7919, F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, f"{_schema(pieces)}, {PLACED}")


def _schema(df: DataFrame) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in df.dtypes)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES,
                rounds: int = ROUNDS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to a written table with a ``length`` column.

    Every length must lie between 1 and ``capacity``.  Groups hold
    ``group_pieces`` pieces or fewer whatever the ids, so no group grows with the data.
    """
    groups = lambda n: max(1, -(-n // group_pieces))
    placed = written(_packed(pieces, groups(pieces.count()), 0, capacity), "packed")
    for turn in range(1, rounds):
        loose = placed.where("loose")
        before, n = loose.agg(F.count_distinct("sequence_id"), F.count(F.lit(1))).first()
        if before < 2:
            break
        again = written(_packed(loose.select(*pieces.columns), groups(n), turn, capacity), "repacked")
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before:
            break
        placed = placed.where(~F.col("loose")).unionByName(again)
    return placed.drop("loose")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Place every document in token sequences, one row per piece.

    A null text counts as empty and still has its end id.  Repeated ids are
    placed row by row.  No rows give no rows.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id).drop("ids"), "token-pieces")
    return pack_pieces(pieces, capacity)


def sequence_tokens(docs: DataFrame, placed: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                    end_id: int = END_ID) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and its ids as little-endian 32-bit numbers.

    ``doc_id`` must be unique.  One sequence's pieces meet in one row, at most ``capacity`` ids.
    """
    ids = token_pieces(docs, tokenizer, capacity, end_id, with_ids=True).select("doc_id", "piece", "ids")
    parts = placed.join(ids, ["doc_id", "piece"]).groupBy("sequence_id")
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda total, part: F.concat(total, part["ids"]))
    return parts.agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_path("byte_bpe_50k.json"))
