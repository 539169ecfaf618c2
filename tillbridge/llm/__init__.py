"""Operators that prepare text corpora for training language models.

Documents are rows with ``doc_id`` and ``text``. All operators handle edge cases the same way:

* Null text is treated as an empty string. Text is never truncated.
* Each row is a separate document, even if it is a duplicate or has a null id. Where order matters,
  documents are sorted by id (nulls last), then by a hash of their text.
* Empty input produces an empty result with the usual schema.
* Extra columns are ignored, regardless of their names. Functions that filter or rewrite
  documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
