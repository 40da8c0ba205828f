"""Command line: run one job over input paths, writing to a new output folder.

    python -m donorlens load EXPORTS STORE            CSV export files to a typed store
    python -m donorlens describe STORE                per-file profile of a store
    python -m donorlens list STORE OUT                every record as a listing line
    python -m donorlens city-sum STORE OUT            CITY<TAB>total, non-teacher giving
    python -m donorlens rank TEXT OUT                 KEY<TAB>NUMBER lines, largest first
    python -m donorlens state-average STORE OUT       state<TAB>average:A,count:N
    python -m donorlens state-spread STORE OUT        state<TAB>median:M,stdDev:S
    python -m donorlens state-counts STORE            bucket<TAB>N on standard output
    python -m donorlens sample PERCENT STORE OUT      Bernoulli sample as listing lines
    python -m donorlens top-five STORE OUT            five largest distinct gift amounts
    python -m donorlens sort STORE OUT                one global order by state, city, total
    python -m donorlens sort-runs STORE OUT           three sorted runs
    python -m donorlens sort-partitioned STORE OUT    three outputs split by state hash
    python -m donorlens sort-grouped STORE OUT        the same, each state numbered

The three split sorts write one folder of ordered part files per output.

A STORE is a Parquet store folder written by ``load``.  Output folders must
not exist.  The session comes from the environment (``spark-submit`` or
``SPARK_*`` settings); ``spark.checkpoint.dir`` must name a shared folder on a
cluster.
"""

from __future__ import annotations

import sys

from pyspark.sql import SparkSession


def _run(spark: SparkSession, command: str, args: list[str]) -> None:
    from donorlens.functions.states import DEFAULT_STATE_CODES
    from donorlens.plans import jobs
    from donorlens.sources import csv_lines, reports, store

    def records(path: str):
        return store.read_store(spark, path)

    if command == "load":
        counts = jobs.load_csv_lines(csv_lines.read_export_files(spark, args[0]), args[1])
        print(f"Number of lines processed:{counts.processed}")
        print(f"Number of errors:{counts.errors}")
    elif command == "describe":
        store.store_profile(spark, args[0]).show(truncate=False)
    elif command == "list":
        reports.write_text_report(records(args[0]), args[1], "records")
    elif command == "city-sum":
        jobs.city_giving_totals(records(args[0]), args[1])
    elif command == "rank":
        lines = spark.read.text(args[0]).withColumnRenamed("value", "line")
        jobs.city_totals_ranked(lines, args[1])
    elif command == "state-average":
        jobs.state_average_report(records(args[0]), args[1])
    elif command == "state-spread":
        jobs.state_spread_report(records(args[0]), args[1])
    elif command == "state-counts":
        counts = jobs.state_bucket_metrics(records(args[0]), list(DEFAULT_STATE_CODES))
        for row in counts.collect():
            print(f"{row['state_bucket']}\t{row['count']}")
    elif command == "sample":
        jobs.sample_listing(records(args[1]), float(args[0]), args[2])
    elif command == "top-five":
        jobs.top_five_listing(records(args[0]), "dollar_amount", args[1])
    elif command == "sort":
        jobs.sorted_report(records(args[0]), args[1])
    elif command == "sort-runs":
        jobs.sorted_runs_report(records(args[0]), args[1])
    elif command == "sort-partitioned":
        jobs.partitioned_sort_report(records(args[0]), args[1])
    elif command == "sort-grouped":
        jobs.grouped_sort_report(records(args[0]), args[1])
    else:
        raise SystemExit(f"unknown command {command!r}\n{__doc__}")


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if not argv or argv[0] in ("-h", "--help"):
        print(__doc__)
        return
    from donorlens.session import build_session

    spark = build_session()
    try:
        _run(spark, argv[0], argv[1:])
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
