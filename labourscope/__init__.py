"""Household labour survey microdata on Spark: from downloaded archives to weighted indicators."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in Python tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
