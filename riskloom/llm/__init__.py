"""Operators that turn web pages, documents and conversations into training data for language models.

They share these conventions:

* Null text is treated as an empty string, and every text is processed in full. Task memory scales with the longest
  text, not with the partition size.
* Empty input produces an empty result with the usual schema.
* An added column replaces any input column of the same name. Other columns are left unchanged.
* Intermediate results are written to the shared ``spark.checkpoint.dir`` directory, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
