"""Operators that prepare training text: search, mixing, cleaning, scoring, fingerprints, archives and deduplication."""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so workers need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
