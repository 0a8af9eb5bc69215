"""Text preprocessing for LLM training: filtering, deduplication, cleaning, formatting and encoding.

Each operator has its own module, and ``jobs`` runs them on a folder of tables. Nothing else in the library
depends on this package.

Row-level operators are column expressions, so they leave all other columns unchanged. Cross-row operators
read only the columns they specify and ignore the rest, regardless of name. For every operator, empty input
produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy routines by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
