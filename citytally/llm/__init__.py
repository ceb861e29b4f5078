"""Training corpus preparation: archives, text extraction, filtering, deduplication, tokenization.

Spark handles partitioning and shuffles; each task processes 2 MB Arrow batches with NumPy.
Operators that add columns overwrite input columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
