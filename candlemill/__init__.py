"""Market bars, technical features and direction models as Spark jobs."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
