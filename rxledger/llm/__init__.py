"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this package. Its operators share these rules:

- Ids are integers. Rows with the same id and text are one document and get the same result. Rows that
  share only their id, or have a null id, are distinct documents; null ids sort first.
- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
- An operator that returns its input preserves every row and column. An output column replaces one of the same name.
- Empty input produces an empty result with the usual schema.
- Results don't depend on input partitioning. Intermediate results are stored in ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions with the task closure, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
