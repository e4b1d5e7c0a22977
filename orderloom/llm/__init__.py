"""Text preprocessing for language model training: filtering, deduplication, decontamination and tokenization.

The operators take DataFrames or columns; `queries` applies each to the tables in a data directory. Nothing else in
the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors can run its tasks without having the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
