"""Structured Streaming over export files arriving in a landing folder.

Export files are read as they arrive, in order of modification time, a
bounded number per micro-batch.  Progress (which files were read) lives in
the query's checkpoint folder, so a stopped or crashed query resumes from the
next unread file.  Every writer below is idempotent per micro-batch id, so a
batch that is replayed after a failure replaces its own earlier output
instead of adding to it: no line is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from donorlens.operators.ordering import top_k_distinct
from donorlens.schema import DONATION_COLUMNS
from donorlens.sources.csv_lines import parse_export_lines
from donorlens.sources.store import read_store

# Files older than this, relative to the newest file seen, would be skipped by
# the file source; export files can be modified long after later files, so
# the window is set wide enough that a late file is always read.
LATE_FILE_WINDOW = "36500d"

BATCH_COLUMN = "batch_id"

# Whole files per micro-batch: enough to amortize the fixed cost of a batch,
# few enough that one batch stays a bounded amount of work after a backlog.
FILES_PER_BATCH = 16


def export_line_stream(spark: SparkSession, landing_dir: str,
                       files_per_batch: int = FILES_PER_BATCH,
                       late_file_window: str = LATE_FILE_WINDOW) -> DataFrame:
    """A streaming DataFrame ``[export_file, line]`` of the export files in ``landing_dir``.

    Files are taken oldest first by modification time, at most
    ``files_per_batch`` per micro-batch, and each file whole.
    """
    return (
        spark.readStream.format("text")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", late_file_window)
        .load(landing_dir)
        .select(F.col("_metadata.file_path").alias("export_file"), F.col("value").alias("line"))
    )


def accepted_stream(lines: DataFrame) -> DataFrame:
    """Typed records of the accepted lines of a line stream."""
    return parse_export_lines(lines.select("line")).where(F.col("accepted")).select(
        *DONATION_COLUMNS
    )


def _start(writer, checkpoint_dir: str, available_now: bool,
           interval: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


def start_incremental_load(lines: DataFrame, store_dir: str, audit_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           interval: str | None = None) -> StreamingQuery:
    """Append each micro-batch's accepted rows to the store and record its line counts.

    Batch ``n`` writes ``<store_dir>/batch_id=n`` and ``<audit_dir>/batch_id=n``,
    replacing any output of an earlier attempt at the same batch.  Readers
    use ``read_store`` and ``read_load_counts``.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        parsed = parse_export_lines(batch.select("line"))
        observation = Observation(f"load-batch-{batch_id}")
        observed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("processed"),
            F.count_if(~F.col("accepted")).alias("errors"),
        )
        (
            observed.where(F.col("accepted"))
            .select(*DONATION_COLUMNS)
            .write.mode("overwrite")
            .parquet(f"{store_dir}/{BATCH_COLUMN}={batch_id}")
        )
        metrics = observation.get
        counts = session.createDataFrame(
            [(int(metrics["processed"]), int(metrics["errors"]))],
            "processed bigint, errors bigint",
        )
        counts.coalesce(1).write.mode("overwrite").parquet(f"{audit_dir}/{BATCH_COLUMN}={batch_id}")

    writer = lines.writeStream.foreachBatch(load_batch)
    return _start(writer, checkpoint_dir, available_now, interval)


def read_loaded_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """All rows appended so far by an incremental load."""
    return read_store(spark, store_dir)


def read_load_counts(spark: SparkSession, audit_dir: str) -> DataFrame:
    """Running line counts of an incremental load: one row ``[processed, errors]``."""
    return spark.read.parquet(audit_dir).agg(
        F.coalesce(F.sum("processed"), F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce(F.sum("errors"), F.lit(0)).cast("bigint").alias("errors"),
    )


def start_running_aggregate(lines: DataFrame, aggregate: Callable[[DataFrame], DataFrame],
                            result_dir: str, checkpoint_dir: str, available_now: bool = True,
                            interval: str | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Keep ``aggregate(accepted records)`` current as files arrive.

    The aggregate is a stateful streaming aggregation whose state is kept in
    the checkpoint folder; each micro-batch writes the complete result as a new
    version under ``result_dir``, and ``read_running_result`` reads the newest
    finished one, so readers never meet a half-written result.  ``aggregate`` must be a grouped aggregation,
    such as ``sum_by_city`` or ``avg_by_state``.

    ``state_partitions`` sets how many partitions hold the state when the
    query first starts with a new checkpoint (the session's shuffle
    partition count otherwise); Spark keeps that number in the checkpoint
    for every restart.  Size it to the number of groups: a few thousand
    cities need few partitions, hundreds of millions need many.  The
    session setting is changed only while the query starts.
    """
    result = aggregate(accepted_stream(lines))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/{BATCH_COLUMN}={batch_id}")

    writer = result.writeStream.outputMode("complete").foreachBatch(publish)
    if state_partitions is None:
        return _start(writer, checkpoint_dir, available_now, interval)
    conf = lines.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return _start(writer, checkpoint_dir, available_now, interval)
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def _newest_version(spark: SparkSession, versions_dir: str) -> str:
    """The newest version whose write has finished, by the marker that Spark leaves."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{versions_dir}/{BATCH_COLUMN}=*/_SUCCESS")
    files = pattern.getFileSystem(spark._jsc.hadoopConfiguration())
    finished = [status.getPath().getParent() for status in files.globStatus(pattern) or []]
    if not finished:
        raise FileNotFoundError(f"no finished result under {versions_dir}")
    return max(finished, key=lambda path: int(path.getName().rpartition("=")[2])).toString()


def read_running_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The newest complete result of a running aggregate."""
    return spark.read.parquet(_newest_version(spark, result_dir))


def _read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _previous_top_k(spark: SparkSession, versions_dir: str, batch_id: int) -> DataFrame | None:
    """The state left by the batch before ``batch_id``.

    Batch ids run consecutively and each batch writes its version before it
    commits, so the previous version is normally ``batch_id - 1``; only if
    that one is missing are the versions listed to find the latest earlier one.
    """
    if batch_id == 0:
        return None
    previous = _read_parquet(spark, f"{versions_dir}/{BATCH_COLUMN}={batch_id - 1}")
    if previous is not None:
        return previous.select(*DONATION_COLUMNS)
    versions = _read_parquet(spark, versions_dir)
    if versions is None:
        return None
    earlier = versions.where(F.col(BATCH_COLUMN) < batch_id)
    latest = earlier.agg(F.max(BATCH_COLUMN).alias("_latest"))
    return earlier.join(F.broadcast(latest), F.col(BATCH_COLUMN) == F.col("_latest")).select(
        *DONATION_COLUMNS
    )


def start_running_top_k(lines: DataFrame, by: str, state_dir: str, checkpoint_dir: str,
                        k: int = 5, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Keep one record for each of the ``k`` largest distinct values of ``by``.

    Each micro-batch finds its own top ``k`` with the batch operator and
    merges it with the ``k`` records the previous batch left, so the state
    is ``k`` rows whatever the stream's length.  Batch ``n`` writes its state
    to ``<state_dir>/versions/batch_id=n``; a replayed batch starts again from batch
    ``n - 1``'s state, so it yields the same result.
    """
    versions_dir = f"{state_dir}/versions"

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        records = accepted_stream(batch)
        # At most k rows; kept, so that the batch is not parsed again for the merge.
        candidates = top_k_distinct(records, by, k).select(*DONATION_COLUMNS).checkpoint(eager=True)
        previous = _previous_top_k(session, versions_dir, batch_id)
        if previous is not None:
            candidates = candidates.unionByName(previous)
        merged = top_k_distinct(candidates, by, k).coalesce(1)
        merged.write.mode("overwrite").parquet(f"{versions_dir}/{BATCH_COLUMN}={batch_id}")

    writer = lines.writeStream.foreachBatch(merge)
    return _start(writer, checkpoint_dir, available_now, interval)


def read_running_top_k(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current top ``k`` records, ``position`` 1 being the smallest value."""
    return spark.read.parquet(_newest_version(spark, f"{state_dir}/versions")).select("position", *DONATION_COLUMNS)
