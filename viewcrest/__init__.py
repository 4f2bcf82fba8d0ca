"""Spark jobs for hourly top-page reports and related traffic analysis."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that the few Python helpers used in tasks are serialized with those tasks and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
