"""The array arithmetic that a task runs on its own batch of rows to apply a stored forest.

This package travels inside the tasks that use it, so executors need NumPy and PyArrow but no
installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
