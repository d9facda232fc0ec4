"""Ship position reports on Apache Spark: ingest, warehouse, quality checks, analytics and models."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
