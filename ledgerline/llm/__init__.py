"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Operators take a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- Null text is treated as an empty string, and empty input produces empty output.
- Documents are processed in full, without truncation.
- Each input row produces one output row. Other columns pass through unchanged, except that an
  output column overwrites an input column of the same name.
- Where order matters, documents are sorted by `doc_id` (nulls first), then by a hash of their text.
  Rows that tie on both get identical results.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
