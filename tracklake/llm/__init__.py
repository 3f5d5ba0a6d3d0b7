"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with a ``text`` column and, in most cases, a ``doc_id`` column.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
