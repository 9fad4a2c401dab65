"""Roomloom turns messy hotel function-room feeds into typed, nested documents on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need
# pyarrow and numpy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
