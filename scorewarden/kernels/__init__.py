"""NumPy helpers that the operators run on one Arrow batch or one bounded group at a time."""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
