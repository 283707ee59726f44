"""Operators that prepare a text corpus for training language models.

Each operator selects only the columns it needs, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
