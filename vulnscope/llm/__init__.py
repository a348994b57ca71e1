"""Preparation of text corpora for training language models, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Functions travel to the workers with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
