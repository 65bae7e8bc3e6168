"""Text preparation for language model training: scoring, filtering, deduplication and mixing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. IDs may be null or
duplicated, and each operator documents how it handles those cases. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
