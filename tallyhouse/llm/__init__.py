"""Operators that turn a raw corpus into training data for language models.

Unless documented otherwise, an operator returns one row per input row, with its output columns
added to the input columns. An input column with the same name as an output column is overwritten;
no other column name collisions are possible.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
