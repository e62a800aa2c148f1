"""Find, evaluate and describe topics in large collections of text with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few helpers that tasks call by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
