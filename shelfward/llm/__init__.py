"""Operators that turn a text corpus into training data. Nothing else in the library depends on them.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Functions prefixed with
``keep_``, ``drop_`` or ``redact_`` preserve all input columns, regardless of their names. Other functions
ignore any extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
