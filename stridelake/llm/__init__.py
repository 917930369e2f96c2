"""Text preparation for language model training: cleaning, scanning, deduplication, mixing, formatting and packing.

Unless an operator says otherwise, `docs` has a long `doc_id` and a string `text`, and null text is treated as empty.
Operators may scan their input more than once, so it should be materialized.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
