"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Spark handles reads, partitioning and shuffles. Within a task, NumPy processes one shard of a few megabytes at a time.
See README.md in this directory for the list of operators.
"""

from pyspark import cloudpickle

import gradtrail

# Serialize the library's code with each task, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(gradtrail)
