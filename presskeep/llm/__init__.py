"""Operators that prepare text collections for training language models.

Each module holds one operator as functions from DataFrame to DataFrame,
and the job that applies it to whole tables.  Functions that run inside
executors travel with the job that uses them, so the package need not be
installed on the workers; numpy and pyarrow must be.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
