"""Text corpus preprocessing for language model training: scoring, deduplication, mixing and tokenization.

Every operator takes a DataFrame with a ``text`` column. Operators that work across rows also need an integer
``doc_id``. Unless an operator documents otherwise:

- all input rows are returned with the results as additional columns, and empty input produces empty output;
- other columns pass through unchanged, except that a result column overwrites an input column of the same name;
- null text is treated as empty, and text is never truncated;
- duplicate rows get identical results, and results do not depend on partitioning.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
