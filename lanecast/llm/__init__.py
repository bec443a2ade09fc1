"""Preparing text corpora for model training: filtering, deduplicating, scoring and packing."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so this package need not be installed on or shipped to executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
