"""Railway service analytics on Spark: preparation, profiling, clustering and classification."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that helpers used in Python tasks are serialized with the task. Executors
# need numpy and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
