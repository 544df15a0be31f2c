"""Spark jobs that turn a title API's responses into marts, dashboard pages and recommendations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so executors can run the few Python tasks without installing this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
