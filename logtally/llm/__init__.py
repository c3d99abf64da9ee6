"""Operators for preparing text corpora for language-model training.

Functions that run on executors travel with the job, so executors need NumPy
and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
