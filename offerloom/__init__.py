"""Spark jobs that turn job-offer feeds into a warehouse, reports and candidate matches."""

import sys

from pyspark import cloudpickle

# Pickle the few Python functions that run inside tasks by value, so executors need the
# package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
