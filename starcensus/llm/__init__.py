"""Prepare text for language-model training: cleaning, deduplication, scoring and mixing.

Operators take DataFrames with an integer ``doc_id`` and a ``text`` column. Nothing else in the
library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value, so executors need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
