"""Shipping the library's worker-side Python code with the job.

Functions that run inside Python workers (pandas UDFs, ``mapInPandas`` and grouped-map
functions) are pickled by value, so executors only need PySpark and pandas, not an installed
copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when Spark sends them to workers."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
