"""Operators that turn raw documents into training data for language models.

Each module holds one operator and the job that applies it to a data folder.
Functions that run inside Spark tasks are shipped to the executors by value, so
executors need this package's third-party libraries but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
