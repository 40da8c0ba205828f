"""donorlens: batch and streaming analytics of donation records on Apache Spark.

Raw CSV export lines are loaded into a typed donation store while rejected
lines are counted; the store feeds per-city totals and rankings, per-state
counts, means, exact medians and standard deviations, state validation
counts, samples, top-k reports and sorted, partitioned outputs.  Every
operator is a function from DataFrames to a DataFrame built from Spark's own
expressions.
"""

from donorlens.schema import DONATION_COLUMNS, DONATION_SCHEMA, MONEY, read_table

__all__ = ["DONATION_COLUMNS", "DONATION_SCHEMA", "MONEY", "read_table"]
