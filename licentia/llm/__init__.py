"""Operators that prepare text corpora for training language models. Nothing else in the library imports them.

Documents are rows with ``doc_id`` and ``text`` columns. No operator requires IDs to be unique or
non-null, and null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
