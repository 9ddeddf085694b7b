"""Load, update and analyse daily weather series with Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle executor-side Python functions by value so they ship with their tasks. The package
# then only needs to be installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
