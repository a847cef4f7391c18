"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with ``doc_id`` and ``text`` columns. All operators follow these conventions:

- Null text is treated as empty. A word is a sequence of characters other than ASCII whitespace.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same id are different
  documents. Rows with the same id and text are one document and get the same result, except where an
  operator selects among rows.
- Empty input produces an empty result with the usual schema.
- Other columns never affect a computation. Where they are passed through, a result column replaces
  any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
