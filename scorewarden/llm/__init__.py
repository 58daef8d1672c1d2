"""Prepare text corpora for language-model training: filter, deduplicate, redact, score and pack.

Each operator has its own module and works on any table of texts. ``queries`` applies them to the
``documents`` table in a data directory. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Serialize this code with each task so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
