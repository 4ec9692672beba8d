"""reviewhouse: a Spark-native business-review warehouse.

The package turns raw business listings, reviews, tips, check-ins, user
profiles, friendships, elite years and a calendar into a dimensional
warehouse (dimension and fact tables), and answers reports and analytics
over it.  Every job is a DataFrame plan: Spark's optimizer chooses the
physical strategy, and the code only decides *what* is computed and where
the data has to move.

Layout
------
``schemas``     declared input schemas
``sources``     readers and writers: Parquet, JSON lines, CSV, JDBC
``functions``   column expressions (text, time, opening hours, geography)
``operators``   reusable DataFrame operators (deduplication, keys, top-k, graphs)
``plans``       the warehouse tables, reports and analytics
``streaming``   Structured Streaming versions of the incremental jobs
``jobs``        one function per named job, taking ``(spark, source_dir)``
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]

__version__ = "0.1.0"

# The few Python functions that run inside tasks (a pandas UDF, a streaming
# state function) are shipped by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
