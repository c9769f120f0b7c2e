"""Operators for preparing text, page and vector tables for language-model training.

Each module holds one operator with a general interface and the job that
applies it to a folder of tables: URL filtering, toxicity, near-duplicates of
texts and of vectors, quality rules, personal data, quality classification,
token counts, packing and mixing. ``corpus_pipeline`` chains five of them.
"""

import sys

from pyspark import cloudpickle

# Kernels travel to the Python workers by value, so a cluster needs only the
# third-party packages there, not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
