"""Operators that turn raw text into a training corpus: filtering, deduplication, decontamination and mixing.

Nothing else in the library imports this package. Its code is pickled by value and shipped with each task, so
executors need NumPy, pandas, PyArrow and xxhash, but do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
