"""Preparing text corpora for language-model training: filtering, deduplication, mixing and sharding.

Operators take a DataFrame and return it with additional columns. An input column with the same name as an
output column is overwritten; all others pass through unchanged. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
