"""The typed donation store: Parquet folders, and key/value export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.schema import DONATION_COLUMNS, DONATION_SCHEMA


def write_store(records: DataFrame, path: str, compression: str = "snappy",
                format: str = "parquet") -> None:
    """Write donation records to a new store folder.

    ``format`` is ``parquet`` (columnar, the default) or ``keyed``
    (pairs of donation id and the record as JSON text).  An
    existing folder is refused.  Records are written as they come: donation
    ids are not deduplicated.
    """
    if format == "keyed":
        write_keyed_export(records, path)
        return
    if format != "parquet":
        raise ValueError(f"unknown store format {format!r}")
    (
        records.select(*DONATION_COLUMNS)
        .write.mode("errorifexists")
        .option("compression", compression)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a store from a file, folder or glob, with the record schema enforced."""
    if format == "keyed":
        return records_from_keyed(read_keyed_export(spark, path))
    if format != "parquet":
        raise ValueError(f"unknown store format {format!r}")
    return spark.read.schema(DONATION_SCHEMA).parquet(path).select(*DONATION_COLUMNS)


def store_profile(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file of a store: name, size in bytes, records and schema.

    Files are listed without reading their contents, so a file without
    records has a row too.  Record counts come from a distributed scan grouped
    by file; the schema is the store's own, as ``name:type`` pairs.
    """
    df = spark.read.parquet(path)
    schema_text = ",".join(f"{f.name}:{f.dataType.simpleString()}" for f in df.schema.fields)
    files = spark.read.format("binaryFile").load(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("length").alias("file_size")
    )
    # Both sides name a file the same way, with special characters encoded.
    counts = (
        df.select(F.col("_metadata.file_path").alias("path"))
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    name = F.element_at(F.split("path", "/"), -1)
    return files.join(counts, "path", "left").select(
        # A plus sign stands for itself in a path.
        F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        "file_size",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("records"),
        F.lit(schema_text).alias("schema"),
    )


def keyed_pairs(records: DataFrame) -> DataFrame:
    """``key`` = donation id, ``value`` = the record as a JSON object text."""
    return records.select(
        F.col("donation_id").alias("key"),
        F.to_json(F.struct(*DONATION_COLUMNS)).alias("value"),
    )


def write_keyed_export(records: DataFrame, path: str) -> None:
    """Write the store as ``key`` and ``value`` text columns in a new Parquet folder."""
    keyed_pairs(records).write.mode("errorifexists").parquet(path)


def read_keyed_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a keyed export back as ``[key, value]`` text pairs."""
    return spark.read.schema("key string, value string").parquet(path)


def records_from_keyed(pairs: DataFrame) -> DataFrame:
    """Typed records from exported JSON values."""
    return pairs.select(F.from_json("value", DONATION_SCHEMA).alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in DONATION_COLUMNS]
    )
