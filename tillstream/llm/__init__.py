"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless noted otherwise:

* each input row produces one output row, and empty input produces empty output;
* null text is treated as an empty string, and text is never truncated;
* rows with the same ID and text get the same result, and a null ID is treated like any other ID;
* other columns are never read, so their names cannot collide with output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
