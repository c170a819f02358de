"""Operators that turn raw documents into training data for language models.

Each takes a DataFrame with `doc_id` and `text` and ignores columns it does not reference.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
