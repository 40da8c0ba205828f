"""Mixing sources to target weights along a training curriculum.

Each source has a weight that changes in a straight line from the start to the
end of training.  The integral of that line says how many of the source's
words the model should have seen at any moment.  Inverting it turns a
document's place in its source (words before it, in a fixed random order) into
the moment of training at which it is due.  Sorting all documents by that
moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.llm.common import id_column, join_groups, read_documents, word_count, written

# Mean weights, dealt to the sources in order of their names and repeating.
WEIGHTS = (5, 2, 1)
# Weight at the start and at the end of training, as a part of the mean.
RAMPS = ((1.5, 0.5), (1.0, 1.0), (0.5, 1.5))
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
# Random-order buckets per source; running sums never cover more than one.
BUCKETS = 4096


def _cycle(values: tuple[float, ...], place: Column) -> Column:
    options = F.array(*[F.lit(float(v)) for v in values])
    return F.element_at(options, (place % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source, from ``source`` and ``source_size``.

    The targets add up to ``share`` of all words, split by weight.  No target
    exceeds ``epochs`` times its source; the excess goes to the others by
    weight.  Sources are filled in order of size per weight: all up to some
    place are full, and the rest share what is left, so one running sum over
    the sources finds every target without repeated rounds.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("place", F.row_number().over(by_name) - 1)
    ranked = ranked.withColumn("weight", _cycle(weights, F.col("place")))
    limit = F.col("source_size") * epochs
    by_need = Window.orderBy(limit / F.col("weight"), "place")
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    after = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum(limit).over(before), F.lit(0))
    ) / F.sum("weight").over(after)
    leveled = ranked.withColumn("level", level).withColumn("full", limit <= F.col("level") * F.col("weight"))
    # The sources that stay below their limit all share the first such level.
    shared = F.min_by(F.when(~F.col("full"), F.col("level")), F.when(~F.col("full"), limit / F.col("weight")))
    return leveled.withColumn("shared", shared.over(everything)).select(
        "source",
        "source_size",
        "place",
        F.when(F.col("full"), limit).otherwise(F.col("shared") * F.col("weight")).cast("double").alias("target"),
    )


def due_time(part: Column, start: Column, end: Column) -> Column:
    """Moment of training (0 to 1) by which a source has given ``part`` of its words,
    when its weight runs in a straight line from ``start`` to ``end``.

    Solves start*t + (end-start)*t*t/2 = part*(start+end)/2 for t.
    """
    demand = part * (start + end) / 2
    return 2 * demand / (start + F.sqrt(F.greatest(start * start + 2 * (end - start) * demand, F.lit(0.0))))


def _running_sizes(rows: DataFrame) -> DataFrame:
    """Adds ``before``: words of the same source that precede the document in random order.

    A source may hold most rows, so the sum runs inside small buckets of the
    random order and adds the total of the earlier buckets.
    """
    sums = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        F.col("source").alias("_source"),
        F.col("bucket").alias("_bucket"),
        F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"),
    )
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id", "size")
    placed = rows.withColumn(
        "inside", F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    matches = placed["source"].eqNullSafe(offsets["_source"]) & (placed["bucket"] == offsets["_bucket"])
    return placed.join(offsets, matches).withColumn("before", F.col("offset") + F.col("inside"))


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS,
                ramps: tuple[tuple[float, float], ...] = RAMPS, share: float = TOTAL_SHARE,
                epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per document: how many words the mix takes, and when.

    ``taken`` is the size times the number of passes in which the document is
    due; ``due`` lists those moments of training, earliest first.  Documents
    are whole in every pass, so a source misses its target by half a document
    at most.  A null or wordless text has size 0 and is due never; a null
    source is a source like others, named last; rows that repeat an id each
    count.  The draw depends only on ``seed`` and the id.
    """
    draw = F.xxhash64(F.col("doc_id"), F.lit(seed))
    rows = docs.select(id_column(docs), "source", word_count(docs["text"]).alias("size"))
    rows = rows.withColumn("draw", draw).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    rows = written(rows, "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = written(source_targets(sizes, weights, share, epochs), "mix-targets")
    placed = join_groups(_running_sizes(rows), targets, ["source"])
    middle = F.col("before") + F.col("size") / 2
    start = _cycle(tuple(r[0] for r in ramps), F.col("place"))
    end = _cycle(tuple(r[1] for r in ramps), F.col("place"))
    moment = lambda turn: F.when(
        (F.col("size") > 0) & (middle + turn * F.col("source_size") < F.col("target")),
        due_time((middle + turn * F.col("source_size")) / F.col("target"), start, end),
    )
    passes = F.array_compact(F.array(*[moment(turn) for turn in range(epochs)]))
    return placed.withColumn("due", passes).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("due")).cast("long").alias("taken"),
        "source",
        "due",
    )


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The mixed documents in training order, one row for each pass, columns unchanged.

    Rows are joined to their moments by id, and a range sort by moment puts
    them in order across the written files.
    """
    moments = mix_sources(docs, **options).select(
        F.col("doc_id").alias("_id"), F.explode("due").alias("_due")
    ).distinct()
    packed = docs.select(F.col("doc_id").cast("long").alias("_key"), F.struct(*docs.columns).alias("_row"))
    due = packed.join(moments, F.col("_key").eqNullSafe(F.col("_id")))
    return due.repartitionByRange("_due", "_key").sortWithinPartitions("_due", "_key").select("_row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with the words taken of each, sorted by first moment of training."""
    mixed = mix_sources(read_documents(spark, tables_dir))
    first = F.get("due", 0)
    return mixed.repartitionByRange(first, "doc_id").sortWithinPartitions(first, "doc_id")
