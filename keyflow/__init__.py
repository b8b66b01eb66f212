"""keyflow: keyed-log analytics on Apache Spark.

Batch and Structured Streaming jobs over append-only keyed logs: word counts,
latest-value tables with deletes, counts that retract when a key changes group,
running account balances with exactly-once output, and enrichment of events
against a changing lookup table.

Functions that run in Python workers (the ordered fold, the frequent-items sketch
and the stateful streaming functions) are pickled by value, so executors need no
installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
