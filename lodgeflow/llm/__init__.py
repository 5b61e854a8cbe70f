"""Operators that prepare text corpora, web pages and embeddings for model training.

Each module holds one operator; ``jobs`` applies them to a folder of tables.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# functions that run in tasks travel with their code, so executors need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
