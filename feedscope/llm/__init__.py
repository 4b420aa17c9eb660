"""Text corpus preparation for language-model training: filtering, deduplication, search, sharding and packing.

Every document operator follows these conventions unless its docstring says otherwise:

* It requires an integer `doc_id` and a string `text`, and returns each input row once with result columns added.
  Other columns pass through unchanged, unless a result column with the same name overwrites them.
* Null text is treated as empty, empty input produces empty output, and texts are never truncated.
* Invalid UTF-8 is compared as raw bytes. Only the tokenizer and the toxicity model decode it as U+FFFD.
* A null `doc_id` sorts last. Duplicate rows get the same result and are not matched against each other.
  Rows with the same ID but different text are evaluated separately.
* The input is scanned more than once, so it should be materialized. Intermediate tables are stored in the session's
  shared folder, and `feedscope.execution.materialize_and_clean_up` deletes them once the result is written.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
