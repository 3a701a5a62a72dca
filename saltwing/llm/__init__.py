"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization, packing and sharding.

Operators read only the specified columns, so extra columns never affect them, regardless of name.
IDs are 64-bit integers. Null text is treated as empty, and invalid UTF-8 bytes as the replacement character.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
