"""Prepare text corpora for language-model training: extraction, filtering, deduplication, mixing and encoding.

The operators take and return DataFrames. :mod:`trackloom.llm.jobs` applies each of them to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
