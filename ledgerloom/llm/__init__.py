"""Operators for preparing text corpora that language models are trained on.

Every operator takes and returns DataFrames.  Code that runs in Python workers
ships with its functions, so the workers need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
