"""Prepare a text corpus for training language models: scan, score, deduplicate, decontaminate and mix it.

Operators take a DataFrame of documents with an integer ``doc_id`` column and a ``text`` column. They share these rules:

- Null text is treated as an empty string, and text is never truncated.
- Operators that compare or join documents drop rows with a null ``doc_id`` and deduplicate the rest by ``doc_id``
  (``corpus.deduplicate_by_doc_id``). Operators that add a column process every row as is.
- Other columns never affect the result. An output column overwrites any input column with the same name.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
