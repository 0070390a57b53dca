"""Operators that turn a raw corpus of documents into training data for language models.

Nothing else in the library depends on this package.
"""

from pyspark import cloudpickle

import spokeflow

# Pickle task code by value, so executors need NumPy and PyArrow installed but not this library.
cloudpickle.register_pickle_by_value(spokeflow)
