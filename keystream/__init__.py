"""keystream: keyed event streams and the tables derived from them, as Spark DataFrame jobs.

Operators are plain functions from DataFrames to DataFrames. They run on batch DataFrames and,
where the plan is legal on a stream, on Structured Streaming DataFrames. Planning, scheduling,
shuffles and state storage are left to Spark.
"""

__version__ = "0.1.0"
