"""Text corpus preprocessing for language model training: cleaning, deduplication and encoding.

Spark partitions and shuffles the data, and NumPy processes one bounded block at a time within each
task. ``mortise.llm.jobs`` applies every operator to a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
