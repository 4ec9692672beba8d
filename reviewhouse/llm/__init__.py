"""Operators for preparing language-model training data.

Each module holds one operator over a table of texts or web pages, written as
a DataFrame plan, and the job that applies it to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package that run inside tasks travel with the plan, so
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
