"""Operators that turn a raw text corpus into training data for language models.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Both are nullable, and duplicate rows
are allowed. Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
