"""Operators that turn raw web text into language-model training data."""

import sys

from pyspark import cloudpickle

# Ship this package's helpers to Python workers by value, so tasks need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
