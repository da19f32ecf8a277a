"""Spark jobs that turn basketball results into features, win models, predictions and reports."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
