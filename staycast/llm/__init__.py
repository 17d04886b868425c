"""Text preprocessing for language model training: cleaning, deduplication, scoring and tokenization.

Every operator takes a DataFrame, preserves its rows and columns, and appends result columns. All
operators follow these conventions:

* Null text is treated as empty, and long text is never truncated.
* An input column with the same name as a result column is overwritten. No other names are reserved.
* Ids may be null or non-unique, and each duplicate row counts as a separate document.
* Empty input produces an empty result with the usual output schema.

The package is pickled by value with each task, so it does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
