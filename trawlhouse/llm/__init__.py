"""Operators that prepare a text corpus for training a language model.

Operators read ``doc_id`` and ``text`` and follow these rules unless documented otherwise:

- Null text is treated as empty, long text is never truncated, and empty input produces an empty result.
- Documents are identified by ID and text together, so null or duplicate IDs are safe.
- Other columns are ignored. Operators that pass them through overwrite any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
