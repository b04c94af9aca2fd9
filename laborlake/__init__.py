"""Spark jobs that validate yearly county labor-force workbooks and publish them as a panel dataset."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the few functions that run on Python workers are serialized with the task.
# Executors need this package's dependencies, but not an installed copy of the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
