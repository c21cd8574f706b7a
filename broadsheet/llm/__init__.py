"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library imports this package. Its operators take a DataFrame of documents with an integer
``doc_id`` and a ``text`` column, and read only the columns named in their docstrings.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
