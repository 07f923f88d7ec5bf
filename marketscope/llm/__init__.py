"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its code is pickled by value and shipped with each Python task,
so executors need NumPy, PyArrow and the other third-party packages, but not a copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
