"""Text corpus preparation for language model training: filtering, deduplication and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as empty, and text is never truncated; unless it is processed in blocks of
  words or lines, a Python worker needs memory of up to 40 times the byte size of the longest text;
* empty input produces an empty result with the usual schema;
* extra columns are allowed, and any that share a name with an output column are overwritten;
* per-document operators return one row per input row, including rows with null or duplicate
  ids;
* cross-document operators require ids, and handle null and duplicate ids as described in
  :func:`tallyline.llm.corpus.deduplicate_by_id`.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
