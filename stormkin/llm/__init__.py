"""Operators that prepare a text corpus for training language models.

Cross-document operators identify documents by an integer id. They drop rows with a null id and
deduplicate by id, keeping the row with the greatest text or vector. Row-level scoring operators
preserve all rows and columns, and overwrite existing columns that have the same names as their
outputs. Null text is treated as an empty string.

The NumPy routines are pickled by value with their tasks, so executors do not need this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
