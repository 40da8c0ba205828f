"""Consecutive positions along a global sort order, computed without a single-task window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, the sorted result is
checkpointed so that partition contents are fixed, and each row's position is
its partition's offset plus its index within the partition.  Only one row per
(partition, group) travels to build the offsets, so the offset table grows
with the partition count and the groups present, not with the rows.
Numbering within groups (``running_sum_within``) adds a running count inside
each (partition, group), a window whose size is bounded by one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.session import checkpoint_root

_PID = "_pos_pid"
_LOCAL = "_pos_local"
_ROW = "_pos_row"


def sorted_and_frozen(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Globally sort ``df`` and checkpoint it.

    A row id is the last sort key, so rows equal in ``order`` (even a third
    of all rows being copies of one row) still split across range
    partitions; it only breaks ties, which every caller leaves open.  The
    range partitioner samples the data, so two evaluations of one sort may
    cut partitions differently; the checkpoint makes the partitioning and
    the row order inside each partition fixed and reusable.  It is written
    to the session's shared checkpoint folder, so it also survives the loss
    of executors.
    """
    checkpoint_root(df.sparkSession)
    with_id = df.withColumn(_ROW, F.monotonically_increasing_id())
    keys = [*order, F.col(_ROW).asc()]
    if partitions:
        ordered = with_id.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    else:
        ordered = with_id.orderBy(*keys)
    return ordered.checkpoint(eager=True).drop(_ROW)


def _with_partition_index(frozen: DataFrame) -> DataFrame:
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), 33)
    return frozen.select("*", pid.alias(_PID), local.alias(_LOCAL))


def number_rows(frozen: DataFrame, name: str = "position", group: str | None = None) -> DataFrame:
    """Add 1-based ``name`` along the order of a frozen sorted DataFrame.

    With ``group``, numbering restarts for each value of that column, which
    must lead the sort order (so a group's rows are contiguous) and take few
    values, such as the number of an output.  As groups follow one another
    along the partitions, the offset table has fewer than partitions +
    groups rows.  It is broadcast, which keeps the frozen partitioning and
    order.  For numbering within groups of unbounded count use
    ``running_sum_within``.
    """
    indexed = _with_partition_index(frozen)
    keys = [_PID] + ([group] if group else [])
    stats = indexed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_LOCAL).alias("_first")
    )
    by_group = Window.partitionBy(*([group] if group else [])).orderBy(_PID)
    offsets = stats.select(
        *keys,
        "_first",
        (F.sum("_n").over(by_group.rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    position = (F.col("_offset") + F.col(_LOCAL) - F.col("_first") + 1).alias(name)
    return indexed.join(F.broadcast(offsets), keys, "inner").select(*frozen.columns, position)


def running_sum_within(frozen: DataFrame, group: str, name: str, weight: str | None = None,
                       group_sums: dict[str, Column] | None = None) -> DataFrame:
    """Add ``name``: the running sum of ``weight`` (1 per row by default) over the
    rows of the same ``group`` value, along the frozen order, this row included.

    A group's rows need not be contiguous.  The running sum inside a
    partition comes from a window over (partition, group), whose size is
    bounded by one partition; sums over earlier partitions come from a small
    per-(partition, group) table.  No task ever holds a whole group, however
    large it is.  ``group_sums`` maps output names to per-row expressions
    whose total over the whole group is added to every row, with the
    group's total weight as ``<name>_total``.  ``group`` must not be null.
    """
    w = F.lit(1).cast("long") if weight is None else F.col(weight)
    extra = dict(group_sums or {})
    indexed = _with_partition_index(frozen).select("*", w.alias("_w"))
    local = F.sum("_w").over(
        Window.partitionBy(_PID, group).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = indexed.select("*", local.alias("_in_part"))
    stats = indexed.groupBy(_PID, group).agg(
        F.sum("_w").alias("_n"), *[F.sum(expr).alias(f"_s_{out}") for out, expr in extra.items()]
    )
    earlier = Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    offsets = stats.select(
        _PID,
        group,
        (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(whole).alias(f"{name}_total"),
        *[F.sum(f"_s_{out}").over(whole).alias(out) for out in extra],
    )
    joined = ranked.join(offsets, [_PID, group], "inner")
    return joined.select(
        *frozen.columns,
        _PID,
        _LOCAL,
        (F.col("_offset") + F.col("_in_part")).alias(name),
        f"{name}_total",
        *extra,
    )


def number_rows_within(frozen: DataFrame, group: str, name: str) -> DataFrame:
    """Add 1-based ``name`` counting a row's place among rows of the same ``group``
    value along the frozen order, where the group's rows need not be
    contiguous (see ``running_sum_within``)."""
    out = running_sum_within(frozen, group, name)
    return out.drop(f"{name}_total")
