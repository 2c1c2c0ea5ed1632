"""Operators that prepare a text corpus for language model training.

Each takes a DataFrame and the names of the columns to use; ``queries`` applies them to the input tables.
Document ids are integers that may be null or duplicated, and each operator documents how it handles those cases.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the library does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
