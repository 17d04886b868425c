"""Distributed training, persistence and scoring for the churn model.

This is the only package that runs Python code on the executors. It is pickled by value with each
task, so the executors need NumPy and PyArrow but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
