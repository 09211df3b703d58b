"""Text preprocessing operators for language model training.

Task code is pickled by value and sent to the executors, so this package only needs to be installed
on the submitting machine. Nothing else in the library depends on it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
