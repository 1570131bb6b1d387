"""Operators that turn ingested text into training data: filtering, deduplication, search, packing.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- documents have an integer ``doc_id`` and a string ``text``, and null text is treated as empty;
- each input row yields one output row, so duplicates are preserved and empty input stays empty;
- other columns pass through, including nulls, but output columns overwrite those of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
