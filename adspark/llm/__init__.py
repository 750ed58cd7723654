"""Preparation of text corpora for language-model training.

Each module holds one operator (``DataFrame -> DataFrame``) and the job that
applies it to a folder of tables.  Operators read only the columns they name,
so other columns of their input, whatever they are called, never interfere.
"""

import sys

from pyspark import cloudpickle

# Python workers get this package's code with each task, so it need not be
# installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
