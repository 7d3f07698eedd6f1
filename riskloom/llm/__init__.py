"""Operators that turn a text corpus into training data for language models.

A *corpus* is a DataFrame with an integer ``doc_id`` and a string ``text``. See ``README.md`` in this directory for
the list of operators. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
