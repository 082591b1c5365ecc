"""Spending analytics for many household ledgers at once, on Spark.

The package registers itself for pickling by value, so the few functions that
run in Python on executors (pandas UDFs and grouped maps) travel with the job
and the package need not be installed on every worker.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
