"""Prepare LLM training data from ingested documents, pages and embeddings.

Nothing else in the library depends on this package. Its task code is pickled by value with each job, so executors
need NumPy, pandas, PyArrow, tokenizers and sentencepiece installed, but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
