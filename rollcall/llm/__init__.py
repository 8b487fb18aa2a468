"""Text corpus preparation for language model training.

Unless documented otherwise, operators take a DataFrame of documents with ``doc_id`` and ``text``
columns. They select only the columns they need, so extra columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
