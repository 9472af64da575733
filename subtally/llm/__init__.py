"""Text corpus preparation for language model training: filtering, deduplication, mixing, tokenization and sharding.

Documents are rows with an integer ``doc_id`` and a ``text``. All operators handle edge cases consistently:

- Null text is treated as an empty string. Each text is processed whole and must fit in a task's memory.
- Row-wise operators, sharding and spelling counts process every row, regardless of its id.
- Cross-document operators identify documents by id. They drop rows with a null id and deduplicate by id, keeping the
  lexicographically greatest text.
- Operators read only the columns they reference, so other column names cannot collide with internal ones.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
