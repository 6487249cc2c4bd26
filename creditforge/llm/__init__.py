"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Spark partitions, joins and groups the corpus;
within each task, Arrow and numpy process the text in batches of roughly a megabyte.

All operators follow these conventions, and each documents any additional ones:

* Null text is treated as an empty string. Text is never truncated.
* Empty input produces an empty result with the usual schema.
* Only the specified columns are read, so extra columns may have any name.
* Results are independent of row order and partitioning, and task retries are deterministic.
"""

from pyspark import cloudpickle

import creditforge

# Pickle task code by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(creditforge)
