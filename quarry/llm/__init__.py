"""Operators that prepare text for language-model training."""

import sys

from pyspark import cloudpickle

# Ship this package's functions to Python workers by value, so tasks do not
# need it installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
