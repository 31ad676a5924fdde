"""Text corpus preparation for LLM training: cleaning, scoring, deduplication, mixing and sharding.

Operators take a DataFrame of documents with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as empty. Words are delimited by ASCII whitespace (space, tab, line breaks and form feed).
- Each input row produces one output row, including duplicate rows and rows with a null ID.
- Empty input produces an empty result with the usual schema.
- Other input columns are never read, regardless of their names. Operators that pass them through overwrite only
  those whose names collide with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
