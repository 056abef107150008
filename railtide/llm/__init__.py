"""Prepare text corpora for language-model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
read only the columns they need, so extra input columns never collide with their internal ones.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
