"""Spark-native ingestion and analytics for retail sales events.

The package lands sales events from a message queue and from store CSV
exports in a date-partitioned Parquet lake, cleans and enriches them with the
customer and product tables of the sales database, and computes the daily,
windowed, customer and product reports a data team runs on top of them.

Every function takes and returns Spark DataFrames (or paths), so the same
transformations serve batch jobs and Structured Streaming queries.
"""

import sys

from pyspark import cloudpickle

# Python functions shipped to executors (the few pandas UDFs) are pickled with
# their code, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
