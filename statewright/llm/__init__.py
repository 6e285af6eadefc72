"""Preparing text corpora for language-model training: one module for each operation.

Each module documents its method, its parameters and how it treats odd input.
``queries`` applies the operations to a folder of tables.
"""

import sys

from pyspark import cloudpickle

# Tasks receive this package's functions with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
