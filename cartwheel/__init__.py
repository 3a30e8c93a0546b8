"""cartwheel: retail sales analytics expressed as Spark DataFrame jobs.

Every job is a function from DataFrames to a DataFrame, so Catalyst plans the
whole query (pushdown, pruning, partial aggregation, join strategy) and the
same code runs on a laptop or a large cluster.  Modules:

* ``sources``   – table readers, export-file ingest with quarantine, writers.
* ``functions`` – reusable column expressions (text cleaning, strict number
  parsing, hashing, tokenising, money arithmetic).
* ``operators`` – generic operators: dedup, keyed aggregation, gap-free ids,
  sampling, set operations, caller-supplied functions, table upserts.
* ``plans``     – the business queries (revenue, customers, orders,
  warehouse ETL, word counts, approximate reports, data quality).
* ``streaming`` – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions that run on executors (pandas UDFs, stateful stream
# operators, caller merges) are shipped by value, so workers need not have
# this package installed or on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
