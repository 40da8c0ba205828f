"""Exact best matches by BM25, over an inverted index cut into shards.

Each shard stores its postings by term, and for every small block of documents
the largest contribution the term makes there.  A query adds up its rare words
exactly, which touches few documents, and the block maxima of its frequent
words.  The most promising blocks are scored first, which sets the score to
beat; of the rest only those whose bound reaches it are opened at all.  Many
queries go through a shard together, so bounds and opened blocks are matrix
products; these are rounded, and what may be a match is then added up exactly.
Document frequencies and lengths are counted over the whole corpus beforehand, so
scores of different shards compare and merging their best matches is exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.common import file_system, id_column, read_documents, text_bytes, word_hashes, written

K1 = 1.2
B = 0.75
TOP = 10
# Documents and words per shard at most, and documents per block.
SHARD_DOCS = 16_000
SHARD_WORDS = 1_500_000
BLOCK = 16
# Queries that one task holds, and shards that it reads, at most about.
QUERY_BLOCK = 2048
TASK_SHARDS = 16
FILE_SHARDS = 4
QUERY_STEP = 50
# Queries whose rare words are added up at once, and numbers in one table of a task, at most about.
SUM_QUERIES = 16
CELLS = 1 << 21

# Queries, documents and scores.
Matches = tuple[np.ndarray, np.ndarray, np.ndarray]

ARRAYS = {"ids": np.int64, "lengths": np.int64, "terms": np.uint64, "edges": np.int32, "rows": np.uint16, "counts": np.int32}
INDEX = "shard string, n_docs long, n_words long, " + ", ".join(f"{name} binary" for name in ARRAYS)


def build_index(docs: DataFrame) -> DataFrame:
    """One row per shard of the inverted index, over every document with an id."""

    def shard(ids: list[int], words: list[np.ndarray]) -> pa.RecordBatch:
        # Documents with the same most frequent word lie together, so blocks are alike inside.
        tops = [int(u[0][u[1].argmax()]) if len(u[0]) else 0 for u in (np.unique(w, return_counts=True) for w in words)]
        order = np.argsort(np.array(tops, np.uint64), kind="stable")
        lengths = np.array([len(words[i]) for i in order], np.int64)
        terms = np.concatenate([words[i] for i in order])
        rows = np.repeat(np.arange(len(order), dtype=np.int32), lengths)
        by_term = np.lexsort((rows, terms))
        terms, rows = terms[by_term], rows[by_term]
        new = np.concatenate((np.ones(min(1, len(terms)), bool), (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1])))
        starts = np.flatnonzero(new)
        counts = np.diff(starts, append=len(terms)).astype(np.int32)
        unique, edges = np.unique(terms[starts], return_index=True)
        arrays = {
            "ids": np.array(ids, np.int64)[order], "lengths": lengths, "terms": unique,
            "edges": np.append(edges, len(starts)), "rows": rows[starts], "counts": counts,
        }
        columns = [[uuid.uuid4().hex], [len(order)], [int(lengths.sum())]]
        columns += [[arrays[name].astype(kind).tobytes()] for name, kind in ARRAYS.items()]
        types = [pa.string(), pa.int64(), pa.int64()] + [pa.binary()] * len(ARRAYS)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["shard", "n_docs", "n_words", *ARRAYS]
        )

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), strict=True):
                ids.append(doc_id)
                words.append(word_hashes(text or b"", lower=True))
                size += len(words[-1])
                if len(ids) >= SHARD_DOCS or size >= SHARD_WORDS:
                    yield shard(ids, words)
                    ids, words, size = [], [], 0
        if ids:
            yield shard(ids, words)

    return docs.select(id_column(docs), "text").where("doc_id is not null").mapInArrow(index, INDEX)


def _document_frequencies(index: DataFrame) -> DataFrame:
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for found, edges in zip(batch["terms"], batch["edges"], strict=True):
                keys = np.frombuffer(found.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(np.diff(np.frombuffer(edges.as_py(), ARRAYS["edges"])).astype(np.int64))], names=["term", "df"]
                )

    return index.select("terms", "edges").mapInArrow(terms, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))


def _query_terms(queries: DataFrame) -> DataFrame:
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"]), strict=True):
                found, counts = np.unique(word_hashes(text or b"", lower=True), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), query_id, np.int64)), pa.array(found.astype(np.int64)), pa.array(counts)],
                    names=["query_id", "term", "tf"],
                )

    rows = queries.select(id_column(queries), "text").where("doc_id is not null")
    return rows.mapInArrow(terms, "query_id long, term long, tf long").groupBy("query_id", "term").agg(F.sum("tf").alias("tf"))


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers of the ranges from ``starts`` to ``ends``, one after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Questions:
    """Queries side by side: each one's words with their weights, one query after the other.

    ``frequent`` marks the words that are bounded by block first; it must be the
    same for all shards, so that equal texts get equal sums everywhere.
    """

    def __init__(self, ends: np.ndarray, terms: np.ndarray, weights: np.ndarray, frequent: np.ndarray, columns: np.ndarray):
        self.columns = columns
        owners = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
        self.terms, self.weights, self.owners = terms[~frequent], weights[~frequent], owners[~frequent]
        self.edges = np.searchsorted(self.owners, np.arange(len(ends) + 1))
        self.table = np.zeros((len(ends), len(columns)))
        self.table[owners[frequent], np.searchsorted(columns, terms[frequent])] = weights[frequent]
        self.rounded = self.table.astype(np.float32)

    def __len__(self) -> int:
        return len(self.table)


class ShardSearch:
    """One shard with its block maxima, ready to answer queries whose frequent words are ``columns``."""

    def __init__(self, arrays: dict[str, np.ndarray], average: float, columns: np.ndarray):
        self.ids, self.terms, self.edges, self.rows = (arrays[k] for k in ("ids", "terms", "edges", "rows"))
        norms = K1 * (1 - B + B * arrays["lengths"] / max(average, 1e-9))
        self.gains = norms[self.rows]
        self.gains += arrays["counts"]
        np.divide(arrays["counts"], self.gains, out=self.gains)
        self.gains *= K1 + 1
        self.n_blocks = -(-len(self.ids) // BLOCK)
        # Postings of the frequent words: their maxima by word and block, then all by document.
        at, known = self._places(columns)
        starts, ends = self.edges[at], self.edges[at + 1]
        postings, column = _runs(starts, ends), np.repeat(np.flatnonzero(known), ends - starts)
        rows, gains = self.rows[postings], self.gains[postings]
        cells = column * self.n_blocks + rows // BLOCK
        firsts = np.flatnonzero(np.diff(cells, prepend=-1))
        self.peak_columns, self.peak_blocks = np.divmod(cells[firsts], self.n_blocks)
        self.peaks = np.maximum.reduceat(gains, firsts) if len(firsts) else gains
        order = np.argsort(rows, kind="stable")
        self.own_columns, self.own_gains = column[order], gains[order]
        self.own_edges = np.searchsorted(rows[order], np.arange(self.n_blocks * BLOCK + 1))

    def _places(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of those of the terms that the shard holds, and which these are."""
        at = np.searchsorted(self.terms, terms)
        known = at < len(self.terms)
        known[known] = self.terms[at[known]] == terms[known]
        return at[known], known

    def _rare_sums(self, asked: Questions) -> np.ndarray:
        """Per query and document, the weighted gains of the query's rare words."""
        n_rows = self.n_blocks * BLOCK
        sums = np.empty((len(asked), n_rows))
        at, known = self._places(asked.terms)
        starts, sizes = self.edges[at], self.edges[at + 1] - self.edges[at]
        weights, cells = asked.weights[known], asked.owners[known] % SUM_QUERIES * n_rows
        edges = np.append(0, np.cumsum(known))[asked.edges]
        for q in range(0, len(asked), SUM_QUERIES):
            part = sums[q : q + SUM_QUERIES]
            own = slice(edges[q], edges[q + len(part)])
            postings = _runs(starts[own], starts[own] + sizes[own])
            found = np.repeat(cells[own], sizes[own]) + self.rows[postings]
            part.ravel()[:] = np.bincount(found, self.gains[postings] * np.repeat(weights[own], sizes[own]), part.size)
        return sums

    def _block_bounds(self, asked: Questions, rare: np.ndarray) -> np.ndarray:
        """Per query and block, a score that no document of the block exceeds, but for rounding."""
        bounds = rare.reshape(len(asked), self.n_blocks, BLOCK).max(axis=2)
        width = max(1, CELLS // self.n_blocks)
        for a in range(0, len(asked.columns), width):
            own = slice(*np.searchsorted(self.peak_columns, (a, a + width)))
            peaks = np.zeros((min(width, len(asked.columns) - a), self.n_blocks), np.float32)
            peaks[self.peak_columns[own] - a, self.peak_blocks[own]] = self.peaks[own]
            bounds += asked.rounded[:, a : a + width] @ peaks
        return bounds

    def _frequent_sums(self, asked: Questions, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """For pairs of a query and a document, the weighted gains of the query's frequent words."""
        starts, ends = self.own_edges[rows], self.own_edges[rows + 1]
        postings, pairs = _runs(starts, ends), np.repeat(np.arange(len(rows)), ends - starts)
        gains = self.own_gains[postings] * asked.table[queries[pairs], self.own_columns[postings]]
        return np.bincount(pairs, gains, len(rows))

    def best(self, asked: Questions, top: int, floors: np.ndarray) -> Matches:
        """The ``top`` documents of each query in this shard; those below its floor may be missing."""
        rare = self._rare_sums(asked)
        bounds = self._block_bounds(asked, rare)
        # Products of rounded numbers may be too small by this; the margin also keeps ties.
        margin = 1 + (len(asked.columns) + 8) * 2.0**-23
        bounds *= margin
        # Where there is no score to beat yet, the most promising blocks set it.
        first = np.repeat(floors[:, None] > 0, self.n_blocks, axis=1)
        promising = np.argpartition(-bounds, min(top, self.n_blocks - 1), axis=1)[:, :top]
        np.put_along_axis(first, promising, True, axis=1)
        found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        for part in (first, ~first):
            is_open = (part & (bounds >= floors[:, None]) & (bounds > 0)).T.copy()
            parts = [found]
            for block in np.flatnonzero(is_open.any(axis=1)):
                queries, row = np.flatnonzero(is_open[block]), block * BLOCK
                edges = self.own_edges[row : row + BLOCK + 1]
                own = slice(edges[0], edges[-1])
                gains = np.zeros((BLOCK, len(asked.columns)), np.float32)
                gains[np.repeat(np.arange(BLOCK), np.diff(edges)), self.own_columns[own]] = self.own_gains[own]
                sums = (rare[queries, row : row + BLOCK] + asked.rounded[queries] @ gains.T) * margin
                q, d = np.nonzero((sums >= floors[queries, None]) & (sums > 0))
                parts.append((queries[q], row + d, sums[q, d]))
            found = tuple(map(np.concatenate, zip(*parts, strict=True)))
            leaders, ranks = _ranked(*found)
            last = leaders[ranks == top - 1]
            floors = floors.copy()
            floors[found[0][last]] = np.maximum(floors[found[0][last]], found[2][last] / margin**2)
        reached = found[2] >= floors[found[0]]
        queries, rows = found[0][reached], found[1][reached]
        scores = rare[queries, rows]
        # Copies of one text may all be matches of each other, so they are added up in parts.
        size = max(1, CELLS // max(1, len(asked.columns)))
        for a in range(0, len(rows), size):
            scores[a : a + size] += self._frequent_sums(asked, queries[a : a + size], rows[a : a + size])
        order, ranks = _ranked(queries, self.ids[rows], scores)
        kept = order[ranks < top]
        return queries[kept], self.ids[rows[kept]], scores[kept]


def _ranked(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of matches by query, falling score and id, and each one's rank in its query, from 0."""
    order = np.lexsort((ids, -scores, queries))
    by_query = queries[order]
    return order, np.arange(len(order)) - np.searchsorted(by_query, by_query)


def _read_shards(file: str, average: float, columns: np.ndarray) -> Iterator[ShardSearch]:
    """The shards of one file of the written index, one at a time."""
    files, path = file_system(file)
    with files.open_input_file(path) as stream:
        for batch in pq.ParquetFile(stream).iter_batches(batch_size=1, columns=list(ARRAYS)):
            arrays = {name: np.frombuffer(batch[name][0].as_buffer(), kind) for name, kind in ARRAYS.items()}
            yield ShardSearch(arrays, average, columns)


def _read_queries(file: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The ids of one file of the written query table, and where their words end, the words, weights and which are frequent."""
    files, path = file_system(file)
    with files.open_input_file(path) as stream:
        table = pq.ParquetFile(stream).read().combine_chunks()
    ends = np.cumsum(np.concatenate([c.value_lengths().to_numpy() for c in table["term"].chunks]))
    terms, weights, frequent = (
        table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("term", "weight", "frequent")
    )
    return table["query_id"].to_numpy(), [ends, terms.astype(np.uint64), weights, frequent]


def _answer(queries_file: str, index_files: list[str], average: float, top: int) -> Matches:
    """The ``top`` matches of each query of one file in the given files of the index."""
    ids, (ends, terms, weights, frequent) = _read_queries(queries_file)
    columns = np.unique(terms[frequent])
    best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    floors = np.zeros(len(ids))
    edges = np.append(0, ends)
    for file in index_files:
        for shard in _read_shards(file, average, columns):
            parts = [best]
            size = max(1, CELLS // max(len(shard.ids), len(columns)))
            for q in range(0, len(ids), size):
                own = slice(edges[q], edges[min(q + size, len(ids))])
                asked = Questions(ends[q : q + size] - edges[q], terms[own], weights[own], frequent[own], columns)
                queries, found, scores = shard.best(asked, top, floors[q : q + size])
                parts.append((queries + q, found, scores))
            best = tuple(map(np.concatenate, zip(*parts, strict=True)))
            order, ranks = _ranked(*best)
            best = tuple(x[order[ranks < top]] for x in best)
            last = ranks[ranks < top] == top - 1
            floors[best[0][last]] = best[2][last]
            del shard  # before the next one is opened
    return ids[best[0]], best[1], best[2]


def _dealt_files(df: DataFrame, hands: int) -> DataFrame:
    """The files of a written table in ``hands`` lists of nearly equal length."""
    files = df.select(F.col("_metadata.file_path").alias("file")).distinct()
    rank = F.row_number().over(Window.orderBy("file"))  # a few names, not the rows
    return files.withColumn("hand", rank % hands).groupBy("hand").agg(F.sort_array(F.collect_list("file")).alias("files"))


def search(queries: DataFrame, docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents by BM25 for each query text: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Words match with A-Z in lower case, and a word counts as often as the
    query holds it.  Equal scores rank by id.  Only documents that share a word
    are matches, so a query without words, or null, has none.  Rows without an
    id take no part; query rows of one id are one query; documents that repeat
    an id are matches of their own.
    """
    index = written(build_index(docs), "search-index", FILE_SHARDS)
    n_docs, n_words, shards = index.agg(F.sum("n_docs"), F.sum("n_words"), F.count(F.lit(1))).first()
    average = (n_words or 0) / max(n_docs or 0, 1)
    idf = F.log1p((F.lit(n_docs or 0) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    frequent = (F.col("df") * BLOCK > F.lit(n_docs or 0)).alias("frequent")
    vectors = (
        _query_terms(queries)
        .join(_document_frequencies(index), "term")
        .groupBy("query_id")
        .agg(F.sort_array(F.collect_list(F.struct("term", (F.col("tf") * idf).alias("weight"), frequent))).alias("vector"))
    )
    vectors = written(vectors.select("query_id", "vector.term", "vector.weight", "vector.frequent"), "query-vectors", QUERY_BLOCK)
    # Every file of queries meets every shard.  Tasks read both from the written tables, so neither
    # is shuffled, and a task's share of the index stays the same however large it is.
    asked = vectors.select(F.col("_metadata.file_path").alias("queries")).distinct()
    lanes = max(1, -(-shards // TASK_SHARDS))
    every = F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("hand")
    pairs = written(asked.select("queries", every).join(_dealt_files(index, lanes), "hand"), "search-tasks")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries_file, index_files in zip(batch["queries"].to_pylist(), batch["files"].to_pylist(), strict=True):
                found = _answer(queries_file, index_files, average, top)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query_id", "doc_id", "score"])

    tasks = pairs.repartitionByRange(max(1, pairs.count()), "queries", "hand").select("queries", "files")
    matches = tasks.mapInArrow(answer, "query_id long, doc_id long, score double")
    # Each task has sent at most ``top`` matches per query.
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    ranked = matches.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    return ranked.select("query_id", "rank", "doc_id", "score")


def sampled_queries(docs: DataFrame, step: int = QUERY_STEP) -> DataFrame:
    """The documents whose id is divisible by ``step``."""
    wanted: Column = docs["doc_id"] % step == 0
    return docs.where(wanted)


def document_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all documents for every fiftieth document."""
    docs = read_documents(spark, tables_dir)
    return search(sampled_queries(docs), docs)
