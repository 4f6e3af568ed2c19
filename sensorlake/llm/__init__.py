"""Operators that prepare text, vectors and web pages as language-model training data.

Each module holds one operator over DataFrames with caller-named columns;
``jobs`` applies them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the task, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
