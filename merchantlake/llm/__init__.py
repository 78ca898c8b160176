"""Preparation of training text and vectors: filtering, deduplication, mixing, token packing and search.

Each module holds one operator as DataFrame functions; ``reports`` applies them to the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Workers get this package's functions with the job, so it need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
