"""Text preprocessing for language model training: filtering, deduplication, scoring and mixing.

Every operator takes DataFrames and returns a DataFrame. ``queries`` applies them to a corpus directory.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
