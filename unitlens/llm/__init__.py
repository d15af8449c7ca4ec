"""Preparation of training text: quality rules, near-duplicates, pseudonyms, mixing, tokens.

Each module holds one operator on DataFrames; ``queries`` applies them to a
folder of tables.  Nothing else in the package imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
