"""Product catalog matching with TF-IDF cosine similarity, and match evaluation, on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value the few Python functions that run inside tasks, so executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
