"""Operators that prepare a text corpus for training language models.

Each module contains one operator or a shared helper, and ``jobs`` applies them to the input tables.
Operators that add columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
