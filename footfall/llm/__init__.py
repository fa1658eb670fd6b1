"""Corpus preparation for language model training: search, extraction, filtering, PII redaction and packing.

Nothing else in the library depends on this package. Its executor-side functions are pickled by value, so executors
need NumPy, PyArrow, xxhash, tokenizers and tiktoken but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
