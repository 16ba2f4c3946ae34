"""Text corpus preprocessing for language model training.

Documents are rows with a 64-bit ``doc_id`` and a ``text``. Spark handles partitioning and
shuffling; within a task, NumPy processes chunks of about a megabyte of text, or a single longer
document. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
