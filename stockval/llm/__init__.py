"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. ``jobs`` applies them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
