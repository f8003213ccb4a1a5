"""Arrival-delay modelling of airline on-time records on Spark.

Modules:
    schema      column names, types and feature sets
    functions   column expressions (typing, clocks)
    sources     landed tables, CSV files, result tables
    operators   cleaning, splits, features, statistics, outliers, models, metrics
    plans       run modes and reports over a folder of landed tables
    streaming   incremental jobs over landed files
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package sends to Python workers (grouped pandas solvers) are
# pickled by value, so executors need only PySpark, NumPy and pandas, not this
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
