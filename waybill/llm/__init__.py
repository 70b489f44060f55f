"""Operators that prepare text corpora for training language models.

Each operator takes the names of the columns it needs and returns a new DataFrame, so other input
columns never cause name collisions. Every input row is treated as a document, even if its id is
null or duplicated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
