"""Text preprocessing for language-model training: extraction, filtering, deduplication, counting and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need their third-party dependencies but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
