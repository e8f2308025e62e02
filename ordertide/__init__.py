"""ordertide: change-feed and event-stream analytics for e-commerce orders on Spark.

Operators are plain functions from DataFrames to DataFrames.  Batch forms are
written with Spark SQL column expressions so Catalyst can push filters and
prune columns; streaming forms wrap the same functions in Structured Streaming
``foreachBatch`` jobs.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so a cluster needs no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
