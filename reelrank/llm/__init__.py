"""Preparation of text corpora for training language models.

Each module holds one operator with a general interface and the job that applies it to the
stored tables ``documents``, ``pages``, ``benchmark``, ``labels`` or ``conversations``.
"""

import sys

from pyspark import cloudpickle

# The kernels travel with their tasks, so executors need no install of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
