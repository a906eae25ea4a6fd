"""Daily price analysis, forecasting and backtesting for every ticker at once, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
