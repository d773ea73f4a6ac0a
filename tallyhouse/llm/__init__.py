"""Operators that prepare text corpora for language-model training.

Their Python functions travel to the executors with the jobs, so nothing
needs to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
