"""Turn unordered ride messages into gap-based sessions and keep routed session tables current.

Batch jobs and Structured Streaming jobs share the same column functions and the
same per-ride session rules.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Python functions of this package that run inside Spark tasks (the per-ride
# state machine) are shipped with the task by value, so executors need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
