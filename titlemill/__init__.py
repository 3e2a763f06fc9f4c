"""Collect, clean, profile and model scholarly titles on Spark.

``functions`` contains column expressions, ``sources`` readers and writers, ``operators`` DataFrame
transformations, ``plans`` batch jobs and ``streaming`` their streaming equivalents.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
