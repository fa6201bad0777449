"""Text corpus preparation for language model training: filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame of documents (``doc_id``, ``text``) and returns its rows with result columns
added. Other columns pass through, unless a result column of the same name overwrites them.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
