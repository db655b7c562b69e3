"""Functions that the corpus operators run in Python workers, on batches already partitioned by Spark.

These modules are pickled by value with each task, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
