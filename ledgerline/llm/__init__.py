"""Preparation of text corpora for language-model training.

Each module holds one operator over a table of documents (or embeddings)
and takes and returns DataFrames; ``jobs`` applies them to the tables of a
folder.  Functions that run inside Spark tasks travel with the task, so the
executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
