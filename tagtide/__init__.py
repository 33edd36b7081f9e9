"""Trend analytics for streams and archives of short social posts, on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python helpers that run inside tasks are serialized with them and
# executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
