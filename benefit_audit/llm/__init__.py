"""Operators that turn a raw text corpus into training data.

Every module holds one operator on DataFrames; ``jobs`` applies them to the
tables of a folder. Functions that run inside tasks are shipped by value, so
executors need only the Python libraries they import, not this package.

Operators that need several passes write their intermediate tables under the
shared folder of ``spark.checkpoint.dir``, so a lost executor costs one stage.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
