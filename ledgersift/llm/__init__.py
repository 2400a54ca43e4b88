"""Text corpus preprocessing for language-model training: filtering, deduplication and tokenisation.

Operators take and return DataFrames. Unless documented otherwise, each reads ``doc_id`` and
``text``, treats null text as empty, treats duplicate rows as separate documents, returns empty
output for empty input, and overwrites any input column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
