"""Corpus preprocessing for language model training: filtering, deduplication and tokenization.

Operators take documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as empty, and malformed UTF-8 is decoded as U+FFFD. Text is never truncated.
- Each input row produces one output row, with the operator's columns added. Unless documented
  otherwise, input columns are preserved regardless of name, except that an added column overwrites
  an input column with the same name.
- Rows with the same ``doc_id`` and text are duplicates of one document. It is counted once, and
  all its rows get the same result. Rows that share only a ``doc_id`` are distinct documents.
- Where order matters, documents are sorted by ``doc_id`` (nulls last), then by a hash of the text.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
