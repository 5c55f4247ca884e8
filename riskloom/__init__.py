"""Clinical risk scoring on Spark: from raw records to models, scores and reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that functions running in Python workers are serialised with their tasks.
# Executors need numpy, pandas and pyarrow, but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
