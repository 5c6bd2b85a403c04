"""Training data preparation for text corpora: cleaning, deduplication, scoring, mixing and export.

Nothing else in the library imports this package. Its operators take *documents*: rows with an
integer ``doc_id`` and a ``text`` column. IDs may be duplicated or null; every row is a document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
