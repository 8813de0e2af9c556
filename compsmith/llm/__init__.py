"""Operators that prepare text corpora for training language models.

Every operator takes a DataFrame and returns its rows with result columns added. See ``keyed`` for
how they handle null IDs, duplicate rows and column name collisions. Nothing else in the library
imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
