"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages,
conversations or vectors; ``queries`` applies them to whole landed tables.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so the package needn't be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
