"""Principal component analysis (PCA) of aligned time series on Apache Spark."""

import sys

from pyspark import cloudpickle

from eigentide.api import reduce_series, store_vector_variance
from eigentide.errors import Refusal
from eigentide.operators.extension import extend_series
from eigentide.sources.store import Store

__all__ = [
    "Refusal",
    "Store",
    "extend_series",
    "reduce_series",
    "store_vector_variance",
]

# Pickle task functions by value, so executors need numpy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
