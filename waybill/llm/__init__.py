"""Operators that prepare text and embeddings as training data for language models.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need its dependencies but not the package itself. This requires that task code references no
library code outside this package, imports names rather than modules, and broadcasts only plain
data.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
