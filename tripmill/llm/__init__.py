"""Text preprocessing for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Nothing else in tripmill
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
