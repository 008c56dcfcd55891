"""Text corpus preparation for LLM training: scoring, filtering, deduplication and packing.

Every operator takes a DataFrame of documents and the names of its id and text columns. Null text
is treated as empty, and extra columns never interfere with an operator.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
