"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. Documents have a long ``doc_id`` and a string ``text``.
Unless an operator documents otherwise:

- null text is treated as empty, and empty input gives empty output;
- operators that compare documents drop rows with a null id, which cannot be ordered or referenced;
- rows that share an id count as one document in comparisons, and each row gets a result;
- other columns are never read, and any that share a name with an output column are overwritten.
"""

from pyspark import cloudpickle

import termwatch

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(termwatch)
