"""Helpers that run inside Python workers, on batches that Spark has already partitioned.

They import nothing from the rest of the library and are pickled by value with each task, so executors
do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
